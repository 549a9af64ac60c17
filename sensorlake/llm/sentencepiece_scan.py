"""SentencePiece encoding of documents of any length, in parallel parts.

A long text is cut every ``part_chars`` characters, usually inside a token.  The
state at a cut is the token across it: how far it reaches beyond the cut and how
long it is.  Each part works out, without knowing its neighbours, which state at
its end can follow which state at its start: a max-plus matrix of 0 (possible)
and minus infinity.  Products of these matrices leave exactly one state per cut,
and then every part is encoded on its own.  The products form a tree: blocks of
parts are multiplied in separate tasks, the blocks' products settle the states
between blocks, and each block then settles the cuts inside it.

This is exact for byte-pair models because of two facts.  A sequence of tokens is
the encoding of its text if and only if each pair of neighbours is the encoding
of theirs.  And no token or merge crosses two characters that stand next to each
other in no piece of the vocabulary, so most questions are settled within a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from sensorlake.llm.tables import saved
from sensorlake.llm.words import spans

_PARTS = "row long, doc_id long, part int, before string, text string, after string"
_NEVER = -np.inf
#: Parts whose matrices are multiplied in one task.
BLOCK_PARTS = 256
#: Tokens decoded at once.
SLICE_TOKENS = 1 << 19


class Tokenizer:
    """A byte-pair model that takes texts as they are, without adding a blank in front."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only byte-pair models that leave characters unchanged can be encoded in parts")
        self.prefix = " " if rules.add_dummy_prefix else ""
        rules.add_dummy_prefix = False
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        normal = proto.SentencePiece.NORMAL
        self.pieces = {piece.piece.replace("▁", " ") for piece in proto.pieces if piece.type == normal}
        self.reach = max(map(len, self.pieces))
        self.joined = {piece[k : k + 2] for piece in self.pieces for k in range(len(piece) - 1)}
        self.characters = [len(piece.piece) if piece.type == normal else 0 for piece in proto.pieces]
        texts = [
            bytes([int(piece.piece[1:-1], 16)]) if piece.type == proto.SentencePiece.BYTE
            else piece.piece.replace("▁", " ").encode() if piece.type == normal else b""
            for piece in proto.pieces
        ]
        self.lengths = np.array([len(text) for text in texts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)

    def tokens(self, text: str) -> list[str]:
        """The tokens as stretches of the text; a character of many bytes is one."""
        out, at, skipped = [], 0, 0
        for token in self.encoder.encode(text):
            if skipped:
                skipped -= 1
                continue
            size = self.characters[token]
            if not size:  # the first of the bytes of one character
                size, skipped = 1, len(text[at].encode()) - 1
            out.append(text[at : at + size])
            at += size
        return out

    def follows(self, one: str, other: str) -> bool:
        """Whether the two tokens can stand next to each other."""
        return one[-1] + other[0] not in self.joined or self.tokens(one + other) == [one, other]


@lru_cache(maxsize=2)
def _tokenizer(model: bytes) -> Tokenizer:
    return Tokenizer(model)


def encode_documents(documents: DataFrame, model_path: str, part_chars: int = 8_192) -> DataFrame:
    """One row per part of a document: doc_id, part, text, token_ids.

    The token_ids of a document's parts, in order, are what the SentencePiece
    library returns for the whole text.  ``text`` is the part's text.  Null and
    empty texts have one part without tokens.  ``documents`` needs doc_id and
    text; other columns are ignored.  Rows without a doc_id and rows that repeat
    one are encoded each.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    tokenizer = _tokenizer(model)
    if part_chars < 2 * tokenizer.reach:
        raise ValueError(f"parts need at least {2 * tokenizer.reach} characters")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    result = "doc_id long, part int, text string, token_ids array<int>"
    short = F.char_length("text") <= part_chars
    led = F.when(F.col("text") == "", "").otherwise(F.concat(F.lit(tokenizer.prefix), "text"))
    whole = texts.where(short).select("doc_id", F.lit(0).alias("part"), F.lit(0).alias("first"), F.lit(0).alias("last"), led.alias("text"), F.lit("").alias("after"))
    long = texts.where(~short).withColumn("row", F.monotonically_increasing_id())
    parts = saved(long.mapInArrow(lambda batches: _cut(batches, model, part_chars), _PARTS).repartition("row", "part"), "text-parts")
    matrices = parts.mapInArrow(lambda batches: _transfers(batches, model), "row long, part int, starts binary, matrix binary")
    matrices = saved(matrices.withColumn("block", F.floor(F.col("part") / BLOCK_PARTS).cast("int")), "part-matrices")
    borders = (
        matrices.groupBy("row", "block")
        .applyInArrow(_combined, "row long, block int, starts binary, matrix binary")
        .groupBy("row")
        .applyInArrow(_block_borders, "row long, block int, entry int, exit int, beyond int")
    )
    states = matrices.join(borders, ["row", "block"]).groupBy("row", "block").applyInArrow(_part_borders, "row long, part int, first int, last int")
    cut = parts.join(states, ["row", "part"]).select("doc_id", "part", "first", "last", "text", "after")
    return whole.union(cut).mapInArrow(lambda batches: _encode(batches, model), result)


def decoded(token_ids: Column | str, part: Column | str, model_path: str) -> Column:
    """The text that a part's token ids stand for.

    It is the part's text again, but for the character U+2581, which
    SentencePiece uses for blanks and so reads back as one.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    @F.arrow_udf("string")
    def decode(ids: pa.Array, parts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(_decode(ids, parts.to_numpy(), _tokenizer(model))) or [pa.array([], pa.string())])

    return decode(token_ids, part)


def _cut(batches: Iterator[pa.RecordBatch], model: bytes, size: int) -> Iterator[pa.RecordBatch]:
    reach = _tokenizer(model).reach
    prefix = _tokenizer(model).prefix
    for batch in batches:
        for row, doc_id, text in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("text")):
            text = prefix + text.as_py()
            cuts = range(0, len(text), size)
            for low in range(0, len(cuts), 256):
                some = cuts[low : low + 256]
                columns = [
                    pa.array([row] * len(some), pa.int64()),
                    pa.array([doc_id] * len(some), pa.int64()),
                    pa.array(range(low, low + len(some)), pa.int32()),
                    pa.array([text[max(0, at - reach) : at] for at in some]),
                    pa.array([text[at : at + size] for at in some]),
                    pa.array([text[at + size : at + size + reach] for at in some]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "part", "before", "text", "after"])


def cut_states(tokenizer: Tokenizer, text: str, cut: int) -> list[tuple[int, int]]:
    """Possible tokens at a cut: characters beyond it, and the token's length."""
    if cut in (0, len(text)):
        return [(0, 0)]
    found = []
    for beyond in range(min(tokenizer.reach, len(text) - cut + 1)):
        for size in range(beyond + 1, min(tokenizer.reach, cut + beyond) + 1):
            if size == 1 or text[cut + beyond - size : cut + beyond] in tokenizer.pieces:
                found.append((beyond, size))
    return found


def transfer(tokenizer: Tokenizer, before: str, body: str, after: str) -> tuple[list[tuple[int, int]], np.ndarray]:
    """States at the start, and the matrix from them to the states at the end."""
    text, low, high = (before + body + after).replace("▁", " "), len(before), len(before) + len(body)
    starts, ends = cut_states(tokenizer, text, low), cut_states(tokenizer, text, high)
    matrix = np.full((len(starts), len(ends)), _NEVER)

    @lru_cache(None)
    def border(at: int, step: int) -> int:
        """The next place from ``at`` on that no token crosses."""
        while 0 < at < len(text) and text[at - 1 : at + 1] in tokenizer.joined:
            at += step
        return at

    @lru_cache(None)
    def first_and_last(begin: int, end: int) -> tuple[str, str]:
        head, tail = border(begin + 1, 1), border(end - 1, -1)
        if head <= tail:
            return tokenizer.tokens(text[begin:head])[0], tokenizer.tokens(text[tail:end])[-1]
        tokens = tokenizer.tokens(text[begin:end])
        return tokens[0], tokens[-1]

    follows = lru_cache(None)(tokenizer.follows)
    for row, (beyond, size) in enumerate(starts):
        for column, (further, length) in enumerate(ends):
            begin, end = low + beyond, high + further
            if begin == end:  # the token at the start already ends the text
                possible = True
            else:
                first, last = first_and_last(begin, end)
                possible = (not length or len(last) == length) and (not size or follows(text[begin - size : begin], first))
            if possible:
                matrix[row, column] = 0
    return starts, matrix


def _transfers(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    tokenizer = _tokenizer(model)
    for batch in batches:
        starts, matrices = [], []
        for row in batch.select(["before", "text", "after"]).to_pylist():
            states, matrix = transfer(tokenizer, row["before"], row["text"], row["after"])
            starts.append(np.array([beyond for beyond, _ in states], np.int32).tobytes())
            matrices.append(_packed(matrix))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("part"), pa.array(starts, pa.binary()), pa.array(matrices, pa.binary())],
            ["row", "part", "starts", "matrix"],
        )


def times(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Max-plus product of matrices of 0 and minus infinity: is there a way through any state in between?"""
    ways = (left == 0).astype(np.float32) @ (right == 0).astype(np.float32)
    return np.where(ways > 0, 0, _NEVER)


def _packed(matrix: np.ndarray) -> bytes:
    """One bit per entry, set where it is 0."""
    return np.packbits(matrix == 0).tobytes() + np.int32(matrix.shape[1]).tobytes()


def _unpacked(table: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per row, how far the states at its start reach, and its matrix."""
    starts = [np.frombuffer(x, np.int32) for x in table.column("starts").to_pylist()]
    matrices = []
    for own, packed in zip(starts, table.column("matrix").to_pylist()):
        columns = int(np.frombuffer(packed[-4:], np.int32)[0])
        bits = np.unpackbits(np.frombuffer(packed[:-4], np.uint8), count=len(own) * columns)
        matrices.append(np.where(bits.reshape(len(own), columns) == 1, 0, _NEVER))
    return starts, matrices


def _combined(table: pa.Table) -> pa.Table:
    """The matrix of a block: the product of its parts' matrices."""
    table = table.sort_by("part")
    _, matrices = _unpacked(table)
    first = table.slice(0, 1)
    product = pa.array([_packed(reduce(times, matrices))], pa.binary())
    return first.select(["row", "block", "starts"]).append_column("matrix", product)


def settled(matrices: list[np.ndarray], entry: int, leave: int) -> list[int]:
    """The state at the start of each matrix, given the first one and the one after the last."""
    reached = [np.where(np.arange(len(matrices[0])) == entry, 0, _NEVER)[None, :]]
    for matrix in matrices[:-1]:
        reached.append(times(reached[-1], matrix))
    onward = [np.where(np.arange(matrices[-1].shape[1]) == leave, 0, _NEVER)[:, None]]
    for matrix in reversed(matrices):
        onward.append(times(matrix, onward[-1]))
    return [int(np.argmax(a[0] + b[:, 0])) for a, b in zip(reached, reversed(onward[1:]))]


def _block_borders(table: pa.Table) -> pa.Table:
    """The states at both ends of each block of a document, and how far the latter reaches."""
    table = table.sort_by("block")
    starts, matrices = _unpacked(table)
    entry = settled(matrices, 0, 0)
    beyond = [int(own[state]) for own, state in zip(starts, entry)]
    columns = [pa.array(column, pa.int32()) for column in (entry, [*entry[1:], 0], [*beyond[1:], 0])]
    return pa.table([table.column("row"), table.column("block"), *columns], ["row", "block", "entry", "exit", "beyond"])


def _part_borders(table: pa.Table) -> pa.Table:
    """How far the tokens at both ends of each part of a block reach beyond the cut."""
    table = table.sort_by("part")
    starts, matrices = _unpacked(table)
    entry, leave, beyond = (table.column(name)[0].as_py() for name in ("entry", "exit", "beyond"))
    first = [int(own[state]) for own, state in zip(starts, settled(matrices, entry, leave))]
    columns = [pa.array(column, pa.int32()) for column in (first, [*first[1:], beyond])]
    return pa.table([table.column("row"), table.column("part"), *columns], ["row", "part", "first", "last"])


def _encode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    tokenizer = _tokenizer(model)
    for batch in batches:
        for low in range(0, batch.num_rows, 256):
            some = batch.slice(low, 256)
            rows = zip(*(some.column(name).to_pylist() for name in ("first", "last", "text", "after")))
            texts = [(text + after[:last])[first:] for first, last, text, after in rows]
            ids = tokenizer.encoder.encode(texts)
            texts = [text if part else text[len(tokenizer.prefix) :] for part, text in zip(some.column("part").to_pylist(), texts)]
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id"), some.column("part"), pa.array(texts), pa.array(ids, pa.list_(pa.int32()))],
                ["doc_id", "part", "text", "token_ids"],
            )


def _decode(ids: pa.Array, parts: np.ndarray, tokenizer: Tokenizer) -> Iterator[pa.Array]:
    """The texts, some at a time: the working arrays take many times their room."""
    ends = np.cumsum(ids.value_lengths().to_numpy())
    low = 0
    while low < len(ids):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + SLICE_TOKENS, "right")))
        some = ids.slice(low, high - low)
        tokens = some.flatten().to_numpy()
        sizes = np.concatenate([[0], np.cumsum(tokenizer.lengths[tokens])])
        data = tokenizer.bytes[spans(tokenizer.starts[tokens], tokenizer.lengths[tokens])]
        edges = sizes[np.concatenate([[0], ends[low:high] - before])]
        skipped = np.where((parts[low:high] == 0) & (np.diff(edges) > 0), len(tokenizer.prefix), 0)
        yield pa.array([data[a + skip : b].tobytes() for a, b, skip in zip(edges[:-1], edges[1:], skipped)], pa.binary()).cast(pa.string())
        low = high
