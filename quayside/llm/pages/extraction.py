"""Train a content model on labelled pages and apply it to a DataFrame of pages without a shuffle."""

from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from quayside.llm.documents import with_struct_fields
from quayside.llm.pages import tree_model
from quayside.llm.pages.starter_pages import generate_synthetic_pages
from quayside.llm.pages.tree_model import ContentModel

_PAGE_BATCH_SIZE = 64


def train_content_model(labelled_df: DataFrame, max_pages: int = 2000) -> ContentModel:
    """Fit a model to rows of `html` and the expected main `text`, with blocks separated by a blank line.

    At most `max_pages` pages are used, sampled by hash. Rows with a null in either column are dropped.
    """
    pages = (
        labelled_df.select("html", "text")
        .dropna()
        .orderBy(xxhash64("html", "text"))
        .take(max_pages)
    )
    if not pages:
        raise ValueError("There are no labelled pages to learn from")
    return tree_model.fit(pages)


@cache
def starter_model() -> ContentModel:
    """Return a model for common layouts, trained on first use from the built-in synthetic pages."""
    return tree_model.fit(generate_synthetic_pages())


def extract_main_text(
    pages_df: DataFrame, model: ContentModel, threshold: float = 0.5
) -> DataFrame:
    """Add the main `text` of each row's `html`, along with the block counts `n_blocks` and `n_kept_blocks`.

    A block is kept if its marginal probability of being content is at least `threshold`. Character
    references are decoded, whitespace within a block is collapsed, and a blank line separates
    blocks. Pages are never truncated by length or depth. Null, empty or textless HTML yields an empty
    string; duplicate rows get the same result, and other columns pass through.
    """

    def build_result(blocks: list[tuple[str, float]]) -> dict:
        content_blocks = [
            text for text, probability in blocks if probability >= threshold
        ]
        return {
            "text": "\n\n".join(content_blocks),
            "n_blocks": len(blocks),
            "n_kept_blocks": len(content_blocks),
        }

    @arrow_udf("text string, n_blocks long, n_kept_blocks long")
    def extract_text(html: pa.Array) -> pa.Array:
        batches = (
            html.slice(start, _PAGE_BATCH_SIZE).to_pylist()
            for start in range(0, len(html), _PAGE_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                pa.array(list(map(build_result, model.text_blocks(batch))))
                for batch in batches
            ]
        )

    return with_struct_fields(pages_df, extract_text("html"))
