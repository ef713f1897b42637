"""Byte-level BPE: texts to token ids and back.

Tokens are runs of bytes, written in a tokenizer file as one printable character per
byte.  Ids travel as packed little-endian 32-bit integers, four bytes a token.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from licita.llm.storage import in_parts

# Pieces that tokens never reach across.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of words whose ids a task keeps; words of more characters than LONG_WORD are not kept.
CACHED_BYTES, LONG_WORD = 48 << 20, 100
# Words that are encoded in one call, bytes of text looked at together, and groups gathered at once.
CALL_WORDS, PART_BYTES, GATHERED = 500, 2 << 20, 1 << 18


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: printable Latin-1 characters stand
    for themselves, the others for code points from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


def tokenizer_of_ranks(path: str) -> str:
    """Tokenizer definition (JSON) for a file of base64 tokens and their ranks.

    Two neighbouring tokens merge where their joined bytes are a token, the lowest rank
    first; so each token gets a merge for every way to cut it in two tokens.
    """
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    written = {token: "".join(map(byte_characters().__getitem__, token)) for token in ranks}
    merges = [(written[t[:k]], written[t[k:]]) for t in sorted(ranks, key=ranks.__getitem__)
              for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    return json.dumps({"version": "1.0", "added_tokens": [], "pre_tokenizer": byte_level, "decoder": byte_level, "model": {
        "type": "BPE", "vocab": {written[t]: r for t, r in ranks.items()}, "merges": merges, "ignore_merges": True}})


def token_bytes(definition: str) -> list[bytes]:
    """The bytes of each token id."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    read = json.loads(definition)
    special = {t["id"]: t["content"].encode() for t in read["added_tokens"]}
    table = [b""] * (max([*read["model"]["vocab"].values(), *special]) + 1)
    for token, i in read["model"]["vocab"].items():
        table[i] = special.get(i) or bytes(map(byte_of.__getitem__, token))
    return table


def whole_text_encoder(definition: str) -> Callable[[list[str]], list[list[int]]]:
    """Ids of each text, without offsets.

    The same vocabulary in the tiktoken library: the ids are equal, in a third of the time that
    the tokenizers library takes.
    """
    import tiktoken

    ranks = {token: i for i, token in enumerate(token_bytes(definition)) if token}
    for special in json.loads(definition)["added_tokens"]:
        ranks.pop(special["content"].encode(), None)
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda texts: encoding.encode_ordinary_batch(texts, num_threads=1)


def gather(items: np.ndarray, starts: np.ndarray, counts: np.ndarray, order: np.ndarray) -> Iterator[bytes]:
    """Packed items of groups, one group after the other as ``order`` names them; group k has the
    ``counts[k]`` items from ``starts[k]`` on."""
    for at in range(0, len(order), GATHERED):
        part = order[at:at + GATHERED]
        sizes = counts[part]
        ends = np.cumsum(sizes)
        yield items[np.repeat(starts[part] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes()


class Encoder:
    """Packed token ids of texts.

    The tokenizer never joins characters across a space that follows a visible character,
    so texts are cut there.  Only distinct words go through the tokenizer; their ids are then
    put in the order of the texts.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        # A task has one core, and the library's threads would keep their memory after it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.sizes = np.array(list(map(len, token_bytes(definition))))
        self.words: dict[str, bytes] = {}  # each read with a space before it
        self.cached_bytes = 0

    def _encode(self, pieces: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words.

        Many words are encoded as one text, whose ids are then cut where the words' bytes end.
        A word that ends in white space could join with the next one, so it is encoded alone.
        """
        alone = [word for word in words if not word or word[-1].isspace()]
        if alone:
            self.words.update(zip(alone, (ids.tobytes() for ids in self._encode([" " + word for word in alone]))))
        words = [word for word in words if word and not word[-1].isspace()]
        calls = [words[k:k + CALL_WORDS] for k in range(0, len(words), CALL_WORDS)]
        for call, ids in zip(calls, self._encode([" " + " ".join(call) for call in calls])):
            ends = np.cumsum([len(word.encode()) + 1 for word in call])
            cuts = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 4).tolist()
            packed = ids.tobytes()
            self.words.update(zip(call, (packed[a:b] for a, b in zip([0, *cuts], cuts))))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Packed ids of each text; null counts as empty."""
        if not len(texts):
            return []
        cut = pc.split_pattern(pc.fill_null(texts, ""), " ")
        starts = cut.offsets.to_numpy()[:-1] - cut.offsets[0].as_py()
        coded = cut.flatten().dictionary_encode()
        order, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()

        # A word that ends in white space, or is nothing, stays joined to the one after it.
        joins = np.array([not word or word[-1].isspace() for word in words])[order]
        joins[np.append(starts[1:], len(order)) - 1] = False
        if joins.any():
            edges = np.flatnonzero(np.diff(joins, prepend=False, append=False))
            joined: dict[str, int] = {}
            for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
                word = " ".join([words[k] for k in order[first:last + 1].tolist()])
                order[first] = joined.setdefault(word, len(words) + len(joined))
            words += joined
            kept = ~np.append(False, joins[:-1])
            starts, order = (np.cumsum(kept) - 1)[starts], order[kept]

        # First words have no space before them.
        first, place = np.unique(order[starts], return_inverse=True)
        order[starts] = len(words) + place
        if self.cached_bytes > CACHED_BYTES:
            self.words.clear()
            self.cached_bytes = 0
        new = list(set(words).difference(self.words))
        self._learn(new)
        packed = [*map(self.words.__getitem__, words), *(ids.tobytes() for ids in self._encode([words[k] for k in first.tolist()]))]
        for word in new:
            if len(word) > LONG_WORD:
                del self.words[word]
        self.cached_bytes += sum(map(len, new)) + 200 * len(new)

        counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids = b"".join(gather(np.frombuffer(b"".join(packed), "<u4"), np.cumsum(counts) - counts, counts, order))
        ends = (4 * np.cumsum(counts[order]))[np.append(starts[1:], len(order)) - 1].tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]


def small_parts(column: pa.Array) -> Iterator[pa.Array]:
    """The column's texts in slices of about PART_BYTES; a longer text is a slice of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(sizes // PART_BYTES)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(column)]):
        yield column.slice(a, b - a)


def token_starts(text: str, ids: bytes, sizes: np.ndarray) -> np.ndarray:
    """Index of the character in which each token starts; ``sizes`` has each token's bytes.
    Tokens that split a character share its index."""
    starts_character = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    at = np.cumsum(sizes[np.frombuffer(ids, "<u4")])
    return (np.cumsum(starts_character) - 1)[np.concatenate(([0], at[:-1]))[:len(at)]]


def decode_ids(ids: bytes, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> bytes:
    """The bytes of packed ids.  They are joined before anything reads them as characters, so
    characters split over tokens come back whole."""
    return b"".join(gather(*table, np.frombuffer(ids, "<u4")))


def decoding_table(definition: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in a row, where each token's begin, and how many it has."""
    tokens = token_bytes(definition)
    sizes = np.array(list(map(len, tokens)))
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


def encode(docs: DataFrame, definition: str, offsets: bool = False, decoded: bool = False) -> DataFrame:
    """``doc_id`` and packed ``ids`` of each row's ``text``; null counts as empty.

    With ``offsets`` also ``starts``, the character in which each token starts; with ``decoded``
    also the bytes that the ids stand for, decoded in the same pass.  Other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())] + [("starts", pa.list_(pa.int32()))] * offsets
                       + [("decoded", pa.binary())] * decoded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = Encoder(definition), decoding_table(definition)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                doc_ids = iter(batch.column("doc_id").to_pylist())
                for texts in small_parts(batch.column("text")):
                    for text, ids in zip(texts, encoder.encode(texts)):
                        yield (next(doc_ids), ids, *([token_starts(text.as_py() or "", ids, encoder.sizes)] if offsets else []),
                               *([decode_ids(ids, table)] if decoded else []))

        yield from in_parts(rows(), schema, 1)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids binary" + ", starts array<int>" * offsets + ", decoded binary" * decoded)


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of its packed ``ids``; null counts as no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(definition)
        for batch in batches:
            decoded = [decode_ids(ids.as_py() or b"", table) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    return kept.mapInArrow(run, StructType([*kept.schema, StructField("decoded", BinaryType())]))
