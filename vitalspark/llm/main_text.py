"""The main text of web pages, found by a linear-chain conditional random field.

A page is a sequence of text blocks (``page_blocks``). Each is main text or
not, told by the names of the elements around it and by the look of its text;
what its neighbours are counts too. The weights are learnt from labelled
pages, and the most likely sequence of labels is found by Viterbi decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitalspark.llm.common import slices, texts_of
from vitalspark.llm.page_blocks import Block, blocks_of
from vitalspark.llm.page_layouts import labelled_page

MAX_PAGES = 1_000  # labelled pages that the weights are learnt from, at most
STEPS = 100        # of gradient ascent
PRIOR = 0.3        # strength of the pull of all weights towards zero


class Model(NamedTuple):
    """Weights in favour of main text."""
    features: dict[str, float]
    start: float              # for the first block
    moves: list[list[float]]  # for a label (0 other, 1 main) after another


def features_of(block: Block) -> list[str]:
    """What the model sees of a block."""
    text, size = block.text, len(block.text)
    seen = [f"in {name}" for name in block.around]
    seen += [f"nearest {name}" for name in block.nearest]
    seen += ["always", f"tag {block.tag}", f"length {size.bit_length()}", f"linked {4 * block.linked // max(size, 1)}",
             f"ends {text[-1] if text[-1] in '.!?:;,' else 'open'}"]
    if not block.nearest:
        seen.append("in nothing named")
    if "©" in text:
        seen.append("copyright sign")
    return seen


def _forward(emit: np.ndarray, moves: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Log sums over all label sequences up to each block; ``emit`` is pages x blocks x 2."""
    out = np.empty_like(emit)
    out[:, 0] = emit[:, 0] + start
    for t in range(1, emit.shape[1]):
        last = out[:, t - 1]
        out[:, t] = emit[:, t] + np.logaddexp(last[:, :1] + moves[0], last[:, 1:] + moves[1])
    return out


def _backward(emit: np.ndarray, moves: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    out = np.zeros_like(emit)
    for t in range(emit.shape[1] - 2, -1, -1):
        after = emit[:, t + 1] + out[:, t + 1]
        later = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
        out[:, t] = np.where((t + 1 < sizes)[:, None], later, 0)
    return out


def fit(pages: list[tuple[list[list[str]], list[bool]]]) -> Model:
    """The model under which the labels of the pages' blocks are most likely, with a normal prior.

    Names seen on one page only tell nothing and are left out.
    """
    pages = [p for p in pages if p[1]]
    if not pages:
        return Model({}, 0.0, [[0.0, 0.0], [0.0, 0.0]])
    held: dict[str, int] = {}
    for features, _ in pages:
        for name in {f for seen in features for f in seen}:
            held[name] = held.get(name, 0) + 1
    number = {name: i for i, name in enumerate(sorted(n for n, pages_with in held.items() if pages_with > 1))}
    sizes = np.array([len(labels) for _, labels in pages])
    page = np.repeat(np.arange(len(pages)), sizes)
    place = np.concatenate([np.arange(n) for n in sizes])
    seen = np.zeros((len(page), len(number)), np.float32)
    for row, names in enumerate(names for features, _ in pages for names in features):
        seen[row, [number[n] for n in names if n in number]] = 1
    labels = np.array([label for _, labels in pages for label in labels], int)
    follows = place > 0
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (labels[:-1][follows[1:]], labels[1:][follows[1:]]), 1)

    weights = np.zeros(len(number) + 5)  # features, start, moves
    moment, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        emit = np.zeros((len(pages), sizes.max(), 2))
        emit[page, place, 1] = seen @ weights[:-5].astype(np.float32)
        moves, start = weights[-4:].reshape(2, 2), np.array([0, weights[-5]])
        ahead, behind = _forward(emit, moves, start), _backward(emit, moves, sizes)
        total = np.logaddexp.reduce(ahead[np.arange(len(pages)), sizes - 1], axis=1)
        chance = np.exp(ahead + behind - total[:, None, None])[page, place, 1]
        joint = np.exp(ahead[:, :-1, :, None] + moves + (emit + behind)[:, 1:, None] - total[:, None, None, None])
        within = np.arange(1, emit.shape[1]) < sizes[:, None]
        slope = np.concatenate([(labels - chance) @ seen, [(labels - chance)[~follows].sum()],
                                (pairs - joint[within].sum(axis=0)).ravel()]) - PRIOR * weights
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights += 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Model(dict(zip(number, weights.tolist())), float(weights[-5]), weights[-4:].reshape(2, 2).tolist())


def decode(model: Model, blocks: list[Block]) -> list[bool]:
    """The most likely labels of a page's blocks."""
    weigh, (stay, enter), (leave, keep) = model.features.get, *model.moves
    other, main = 0.0, model.start
    came: list[tuple[bool, bool]] = []  # whether the best way to (other, main) comes from main
    for i, block in enumerate(blocks):
        if i:
            came.append((main + leave > other + stay, main + keep > other + enter))
            other, main = max(other + stay, main + leave), max(other + enter, main + keep)
        main += sum(weigh(name, 0.0) for name in features_of(block))
    labels = [main > other] if blocks else []
    for ways in reversed(came):
        labels.append(ways[labels[-1]])
    return labels[::-1]


def labelled_pages(spark: SparkSession, count: int = MAX_PAGES) -> DataFrame:
    """Pages of many layouts with their main text marked, made from rules; see ``page_layouts``."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([labelled_page(i) for i in batch.column(0).to_pylist()])], ["html"])

    return spark.range(count).mapInArrow(make, "html string")


def train(labelled: DataFrame, html_col: str = "html", max_pages: int = MAX_PAGES) -> Model:
    """Learn from pages whose elements carry ``data-main`` "1" (main text) or "0"; ``max_pages`` of them at most.

    An element without the attribute is like the one around it; the page is "0".
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [list(blocks_of(text)) for text in texts_of(batch, "html")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([[features_of(b) for b in page] for page in pages], pa.list_(pa.list_(pa.string()))),
                 pa.array([[b.main for b in page] for page in pages], pa.list_(pa.bool_()))], ["features", "main"])

    pages = labelled.selectExpr(f"`{html_col}` as html").limit(max_pages).mapInArrow(
        read, "features array<array<string>>, main array<boolean>")
    return fit([(row.features, row.main) for row in pages.collect()])


def main_texts(pages: DataFrame, model: Model, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Rows (id, url, text), one for each page: the blocks of its main text, one to a line.

    White space inside a block is a single space and character references are
    decoded. A page without main text, an empty and a null one have an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = []
                for html in texts_of(part, "html"):
                    blocks = list(blocks_of(html))
                    texts.append("\n".join(b.text for b, main in zip(blocks, decode(model, blocks)) if main))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), pa.array(texts, pa.string())],
                                                 ["id", "url", "text"])

    rows = pages.selectExpr(f"`{id_col}` as id", f"`{url_col}` as url", f"`{html_col}` as html")
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string")
