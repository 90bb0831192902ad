"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a pre-token has one encoding, and that encoding ends in one token. A token found to end at a prefix
is that last token exactly if it is compatible with the last token of the shorter prefix before it, that is, if
merging the two side by side leaves both as they are. So one pass over the vocabulary matches fills the table of last
tokens, and following it back from the end gives the ids. The work grows linearly with the length of a pre-token.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from counterflow.llm import pieces


class PrefixEncoder:
    """Encodes and decodes with a byte-level BPE tokenizer given as its JSON definition.

    It remembers the results of the latest pre-tokens, up to twice ``remembered`` of them.
    """

    def __init__(self, definition: str, remembered: int = 50_000):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("a byte-level BPE tokenizer without a normalizer is needed")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.tokens = {i: token for token, i in model["vocab"].items()}
        self.joins, self.halves = self._merge_tree(merges, model["vocab"])
        alphabet = pieces.byte_alphabet()
        self.added = pieces.added_tokens(definition)
        self.bytes = ({i: bytes(alphabet[c] for c in token) for i, token in self.tokens.items()}
                      | {i: text.encode() for text, i in self.added.items()})
        self.suffixes = ahocorasick.Automaton()
        for token, i in model["vocab"].items():
            self.suffixes.add_word(token, (i, len(token)))
        self.suffixes.make_automaton()
        self.fits = pieces.Memo(self._fits, limit=200_000)
        self.cut, self.split = pieces.splitter(definition), pieces.pre_tokens(definition)
        self.of_piece = pieces.Memo(lambda piece: self.written(self.encode_piece(piece)), remembered)
        self.of_added = {text: self.written([i]) for text, i in self.added.items()}

    def merged(self, parts: list[str]) -> list[str]:
        """The parts after all merges, lowest rank first; used on one or two tokens' characters only."""
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), at) for at, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    @staticmethod
    def _merge_tree(merges: list[tuple[str, str]], vocab: dict[str, int]) -> tuple[dict, dict]:
        """Rank by pair of ids, and (rank, left half, right half) by the id that a merge makes.

        Both are empty unless every token is made by one merge only, after those of its halves.
        """
        joins, halves = {}, {}
        for rank, (left, right) in enumerate(merges):
            pair, made = (vocab.get(left), vocab.get(right)), vocab.get(left + right)
            if None in (*pair, made) or made in halves or any(
                    len(half) > 1 and i not in halves for half, i in zip((left, right), pair)):
                return {}, {}
            joins[pair], halves[made] = rank, (rank, *pair)
        return joins, halves

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether the tokens stay as they are side by side; -1 stands for the start of the pre-token."""
        left, right = pair
        if left < 0 or not self.halves:
            parts = [self.tokens[i] for i in pair if i >= 0]
            return self.merged(list("".join(parts))) == parts
        if not (self.fits[-1, left] and self.fits[-1, right]):
            return False
        # Merges are undone, the latest first. The parts that then touch must not merge before the one just undone.
        joins, halves, single = self.joins, self.halves, (-1, None, None)
        limit = len(joins)
        while joins.get((left, right), limit) >= limit:
            (made_left, _, inner_left), (made_right, inner_right, _) = halves.get(left, single), halves.get(right, single)
            if made_left > made_right:
                left, limit = inner_left, made_left
            elif made_right >= 0:
                # Of equal merges the left one comes first, which is the one across the border.
                right, limit = inner_right, made_right + 1
            else:
                return True
        return False

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one pre-token."""
        piece = pieces.in_byte_alphabet(piece)
        # The last token (id, length) of the prefix that ends at each character; the empty prefix stands at -1.
        last: list[tuple[int, int] | None] = [*[None] * len(piece), (-1, 0)]
        fits = self.fits
        for end, match in self.suffixes.iter(piece):
            if last[end] is None and (before := last[end - match[1]]) and fits[before[0], match[0]]:
                last[end] = match
        ids, at = [], len(piece) - 1
        while at >= 0:
            token, length = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]

    def written(self, ids: list[int]) -> tuple[tuple[int, ...], str, bytes]:
        """The ids, the same in decimal with commas between, and the bytes that they stand for.

        Hundreds of thousands are remembered. Python's garbage collector would visit lists among them again and again.
        """
        return tuple(ids), ",".join(map(str, ids)), b"".join(map(self.bytes.__getitem__, ids))

    def encode_parts(self, text: str) -> list[tuple[tuple[int, ...], str, bytes]]:
        """What ``written`` gives for every pre-token and added token of the text."""
        parts: list[tuple[tuple[int, ...], str, bytes]] = []
        for added, part in self.cut(text):
            if added:
                parts.append(self.of_added[part])
            else:
                parts.extend(map(self.of_piece.__getitem__, self.split(part)))
        # Texts are cut at added tokens, which can leave empty parts.
        return [part for part in parts if part[0]]

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(ids for ids, _, _ in self.encode_parts(text)))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", errors="replace")


def _map_texts(documents: DataFrame, tokenizer_path: str, id_column: str, text_column: str, columns: str,
               derive: Callable[[PrefixEncoder, str], tuple], remembered: int) -> DataFrame:
    """One result row per document, made from its text by ``derive`` on the executors."""
    shared = documents.sparkSession.sparkContext.broadcast(pieces.read_definition(tokenizer_path))
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    schema = pa.schema([("id", to_arrow_type(rows.schema["id"].dataType)),
                        *((f.name, to_arrow_type(f.dataType)) for f in StructType.fromDDL(columns))])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = pieces.worker_state(PrefixEncoder, shared.value, remembered)
        for batch in batches:
            # A few hundred texts at a time, so that a batch of long ones doesn't hold all their ids at once.
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                derived = list(zip(*(derive(bpe, text.as_py()) for text in part.column(1))))
                columns_of = [pa.array(values, field.type) for values, field in zip(derived, list(schema)[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns_of], names=schema.names)

    mapped = rows.mapInArrow(each, f"id {rows.schema['id'].dataType.simpleString()}, {columns}")
    return mapped.withColumnRenamed("id", id_column)


def encode_texts(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                 text_column: str = "text", remembered: int = 50_000) -> DataFrame:
    """``(id, ids array<int>, decoded string)`` for every row: the whole text's token ids, and those ids decoded.

    A null text counts as empty and gives no ids; repeated rows are encoded each; other columns are ignored.
    Workers remember up to twice ``remembered`` pre-tokens, at about 250 bytes each.
    """
    def both(bpe: PrefixEncoder, text: str) -> tuple:
        ids = bpe.encode(text)
        return ids, bpe.decode(ids)

    return _map_texts(documents, tokenizer_path, id_column, text_column, "ids array<int>, decoded string", both, remembered)


def encoding_digests(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                     text_column: str = "text", remembered: int = 300_000) -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256)``: digests of ``encode_texts``, without moving the ids.

    ``ids_sha256`` is of the decimal ids joined by commas, ``decoded_sha256`` of the decoded text in UTF-8.
    """
    def digests(bpe: PrefixEncoder, text: str) -> tuple:
        ids, written, data = zip(*bpe.encode_parts(text)) if text else ((), (), ())
        decoded = b"".join(data).decode("utf-8", errors="replace")
        return (sum(map(len, ids)), hashlib.sha256(",".join(written).encode()).hexdigest(),
                hashlib.sha256(decoded.encode()).hexdigest())

    return _map_texts(documents, tokenizer_path, id_column, text_column,
                      "n_tokens long, ids_sha256 string, decoded_sha256 string", digests, remembered)
