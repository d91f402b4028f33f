"""Exact token counts with a fast path for single-token strings.

Merges never cross pre-token boundaries, so a text's token count is the sum over its pre-tokens.
Before any text is read, each vocabulary string is encoded on its own to check that it yields one
token; being in the vocabulary does not guarantee that. Pre-tokens that match a verified string
count as 1 via a lookup, and only the rest are encoded.
"""

import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from quayside.llm.batches import values_of
from quayside.llm.text import null_to_empty

_MAX_CACHE_ENTRIES = 300_000
_MAX_CACHED_LENGTH = 64
_CHUNK_CHARS = 1 << 18


class PieceTokenizer:
    """Wraps a SentencePiece model. A pre-token is a run of whitespace markers plus the text up to the next marker."""

    _PRE_TOKEN = re.compile("▁+[^▁]*")
    _BORDER = re.compile("(?<!▁)▁")
    # Prepended when encoding a single pre-token, to absorb the whitespace marker added at the start of every text.
    _LEAD = "a"

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._lead_tokens = len(self._model.encode(self._LEAD))

    def vocabulary(self) -> list[str]:
        """Return the pieces that can be pre-tokens. Raise `ValueError` if merges could cross pre-token boundaries."""
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        if (
            any("▁" in piece.lstrip("▁") for piece in pieces)
            or self._model.normalize(self._LEAD) != f"▁{self._LEAD}"
        ):
            raise ValueError(
                "This model does not split texts before spaces, so words cannot be counted apart"
            )
        return [piece for piece in pieces if piece.startswith("▁")]

    def pre_tokens(self, text: str) -> Iterator[list[str]]:
        """Yield all pre-tokens of a text in chunks of bounded size."""
        text, start = self._model.normalize(text), 0
        while start < len(text):
            boundary = self._BORDER.search(text, start + _CHUNK_CHARS)
            end = boundary.start() if boundary else len(text)
            yield self._PRE_TOKEN.findall(text, start, end)
            start = end

    def merged_length(self, pre_token: str) -> int:
        """Return the number of tokens in a pre-token after applying merges."""
        return len(self._model.encode(self._LEAD + pre_token)) - self._lead_tokens


class JsonTokenizer:
    """Wraps a `tokenizers` model, using its own normaliser and pre-tokeniser. Special tokens count as 1."""

    def __init__(self, content: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        ):
            raise ValueError(
                "Special strings that depend on their surroundings cannot be counted apart"
            )
        self._special = {token.content for token in added_tokens}
        self._raw_special = self._any_of(
            [token.content for token in added_tokens if not token.normalized]
        )
        self._normalised_special = self._any_of(
            [token.content for token in added_tokens if token.normalized]
        )

    @staticmethod
    def _any_of(strings: list[str]) -> re.Pattern:
        return re.compile(
            f"({'|'.join(map(re.escape, sorted(strings, key=len, reverse=True))) or '(?!)'})"
        )

    def vocabulary(self) -> list[str]:
        """Return the vocabulary strings as they appear in text, without the end-of-word suffix."""
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        return [
            entry.removesuffix(word_suffix) for entry in self._tokenizer.get_vocab()
        ]

    def pre_tokens(self, text: str) -> Iterator[list[str]]:
        """Yield all pre-tokens of a text, with one list per segment between special tokens."""
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        segments = self._raw_special.split(text)
        yield segments[1::2]
        for segment in segments[::2]:
            parts = self._normalised_special.split(
                normaliser.normalize_str(segment) if normaliser else segment
            )
            yield parts[1::2]
            for part in filter(None, parts[::2]):
                yield (
                    [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(part)]
                    if pre_tokenizer
                    else [part]
                )

    def merged_length(self, pre_token: str) -> int:
        """Return the number of tokens in a pre-token after applying merges."""
        return (
            1
            if pre_token in self._special
            else len(self._tokenizer.model.tokenize(pre_token))
        )


Tokenizer = PieceTokenizer | JsonTokenizer

_TOKENIZER_BY_SUFFIX = {".model": PieceTokenizer, ".json": JsonTokenizer}


def single_token_strings(tokenizer: Tokenizer) -> list[str]:
    """Return the vocabulary strings that encode to exactly one token."""
    return [
        entry for entry in tokenizer.vocabulary() if tokenizer.merged_length(entry) == 1
    ]


class _TokenCountCache(dict):
    """Bounded cache of token counts per pre-token, preloaded with the single-token strings in `whole`."""

    def __init__(self, tokenizer: Tokenizer, whole: list[str]):
        self._tokenizer = tokenizer
        self._whole = dict.fromkeys(whole, 1)
        super().__init__(self._whole)

    def __missing__(self, pre_token: str) -> int:
        n_tokens = self._tokenizer.merged_length(pre_token)
        if len(self) >= len(self._whole) + _MAX_CACHE_ENTRIES:
            self.clear()
            self.update(self._whole)
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            self[pre_token] = n_tokens
        return n_tokens

    def of_text(self, text: str) -> int:
        return sum(
            sum(map(self.__getitem__, pre_tokens))
            for pre_tokens in self._tokenizer.pre_tokens(text)
        )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `n_tokens`, the count the tokenizer's library gives for the full text without adding special tokens.

    `tokenizer_file` is a SentencePiece `.model` or a `tokenizers` `.json` file on the submitting
    machine; its content is shipped to the executors with the job. Null and empty texts have 0 tokens.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _TOKENIZER_BY_SUFFIX:
        raise ValueError(f"{path.name} is neither a .model nor a .json tokenizer")
    tokenizer_cls = _TOKENIZER_BY_SUFFIX[path.suffix]
    content = path.read_bytes()
    single_tokens = single_token_strings(tokenizer_cls(content))

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _TokenCountCache(tokenizer_cls(content), single_tokens)
        for texts in batches:
            yield pa.array(map(cache.of_text, values_of(texts)), pa.int64())

    return docs.withColumn("n_tokens", count_tokens_udf(null_to_empty("text")))
