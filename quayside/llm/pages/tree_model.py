"""A conditional random field on DOM trees, with exact inference by sum-product message passing.

Each node is boilerplate, content, or frame (an ancestor of the content). A node's features determine its
unary potential, and a pairwise potential couples it to its parent, so a one-word paragraph is kept
with its article and a long comment is dropped with its section.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np

from quayside.llm.pages.dom import TEXT, Node, node_features, parse, path_to_root

BOILERPLATE, CONTENT, FRAME = range(3)
_NUM_STATES = 3


class Forest:
    """A batch of DOM trees stored as flat arrays, so message passing is vectorised over each level."""

    def __init__(self, pages: Sequence[list[Node]], feature_indices: Mapping[str, int]):
        parents, depths, node_ids, feature_ids = [], [], [], []
        for nodes in pages:
            offset = len(parents)
            for node, names in zip(nodes, node_features(nodes)):
                known_ids = [
                    feature_indices[name] for name in names if name in feature_indices
                ]
                feature_ids += known_ids
                node_ids += [len(parents)] * len(known_ids)
                depths.append(
                    depths[offset + node.parent] + 1 if node.parent >= 0 else 0
                )
                parents.append(offset + node.parent if node.parent >= 0 else -1)
        self.parents, self.owners, self.features = (
            np.array(values, np.intp) for values in (parents, node_ids, feature_ids)
        )
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )

    def potentials(self, weights: np.ndarray) -> np.ndarray:
        """Return the unary log potential for each node and state."""
        return _sum_by_group(weights[self.features], self.owners, len(self.parents))


def _sum_by_group(
    rows: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T], axis=1
    )


def _logsumexp(scores: np.ndarray) -> np.ndarray:
    """Compute log-sum-exp over the last axis."""
    slices = np.moveaxis(scores, -1, 0)
    max_scores = np.maximum.reduce(np.ascontiguousarray(slices))
    return max_scores + np.log(sum(np.exp(values - max_scores) for values in slices))


def sum_product(
    forest: Forest, potentials: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the node marginals, the expected count of each parent-child state pair, and log Z."""
    beliefs = potentials.astype(float)
    conditionals = []
    for level in forest.levels[:0:-1]:
        joint = transitions + beliefs[level, None, :]
        upward_messages = _logsumexp(joint)
        conditionals.append(np.exp(joint - upward_messages[:, :, None]))
        np.add.at(beliefs, forest.parents[level], upward_messages)
    roots = forest.levels[0]
    log_normalisers = _logsumexp(beliefs[roots])
    marginals = np.empty_like(beliefs)
    pair_counts = np.zeros_like(transitions)
    marginals[roots] = np.exp(beliefs[roots] - log_normalisers[:, None])
    for level, conditional in zip(forest.levels[1:], reversed(conditionals)):
        # The downward message is the parent's marginal excluding the upward message, which `conditional` divides out.
        joint = marginals[forest.parents[level], :, None] * conditional
        marginals[level] = joint.sum(axis=1)
        pair_counts += joint.sum(axis=0)
    return marginals, pair_counts, float(log_normalisers.sum())


@dataclass(frozen=True)
class ContentModel:
    """A trained CRF: one row of `weights` per feature name, and the log potentials of parent-child state pairs."""

    feature_numbers: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def text_blocks(self, pages: Iterable[str | None]) -> list[list[tuple[str, float]]]:
        """Return each HTML page's text blocks in order, paired with their marginal probability of being content."""
        trees = [parse(html) for html in pages]
        forest = Forest(trees, self.feature_numbers)
        probabilities = iter(
            sum_product(forest, forest.potentials(self.weights), self.transitions)[0][
                :, CONTENT
            ].tolist()
        )
        return [
            [
                (node.text, probability)
                for node, probability in zip(nodes, probabilities)
                if node.tag == TEXT
            ]
            for nodes in trees
        ]


def _label_node_states(nodes: list[Node], main_text: str) -> list[int]:
    """Label each node. Main text blocks and their ancestors, up to the lowest common ancestor, are content."""
    target_blocks = {" ".join(block.split()) for block in main_text.split("\n\n")}
    paths = [
        path_to_root(nodes, index)[::-1]
        for index, node in enumerate(nodes)
        if node.text and node.text in target_blocks
    ]
    content = {index for path in paths for index in path}
    frame = set(commonprefix(paths)[:-1])
    return [
        FRAME if index in frame else CONTENT if index in content else BOILERPLATE
        for index in range(len(nodes))
    ]


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS. `objective` returns the value and its gradient."""
    params, history = np.zeros(num_params), []
    value, gradient = objective(params)
    for _ in range(max_iter):
        if np.linalg.norm(gradient) < 1e-3:
            break
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        step, grad_delta = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
            )
        while (trial := objective(params + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        history = [*history[-19:], (direction, trial[1] - gradient)]
        params, (value, gradient) = params + direction, trial
    return params


def fit(
    labelled_pages: Sequence[tuple[str, str]], penalty: float = 1.0, max_iter: int = 80
) -> ContentModel:
    """Fit a model to (HTML, main text) pairs by maximum likelihood, with an L2 `penalty` on all weights."""
    trees = [parse(html) for html, _ in labelled_pages]
    feature_names = sorted(
        {
            name
            for nodes in trees
            for features in node_features(nodes)
            for name in features
        }
    )
    feature_indices = {name: index for index, name in enumerate(feature_names)}
    forest = Forest(trees, feature_indices)
    one_hot_labels = np.eye(_NUM_STATES)[
        [
            state
            for nodes, (_, text) in zip(trees, labelled_pages)
            for state in _label_node_states(nodes, text)
        ]
    ]
    has_parent = forest.parents >= 0
    observed_counts = (
        one_hot_labels[forest.parents[has_parent]].T @ one_hot_labels[has_parent]
    )

    def unpack_params(params: np.ndarray) -> list[np.ndarray]:
        return np.split(params.reshape(-1, _NUM_STATES), [len(feature_names)])

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack_params(params)
        potentials = forest.potentials(weights)
        marginals, expected_counts, log_z = sum_product(forest, potentials, transitions)
        loss = (
            log_z
            - (potentials * one_hot_labels).sum()
            - (transitions * observed_counts).sum()
        )
        feature_gradient = _sum_by_group(
            (marginals - one_hot_labels)[forest.owners],
            forest.features,
            len(feature_names),
        )
        gradient = np.vstack(
            [feature_gradient, expected_counts - observed_counts]
        ).ravel()
        return loss + penalty * params @ params / 2, gradient + penalty * params

    return ContentModel(
        feature_indices,
        *unpack_params(
            _minimise_lbfgs(
                compute_loss_and_gradient,
                (len(feature_names) + _NUM_STATES) * _NUM_STATES,
                max_iter,
            )
        ),
    )
