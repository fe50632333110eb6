"""Byte-pair encoding and decoding of whole texts with a public word-level vocabulary.

Each task keeps one index of the distinct words it has met, and encodes new words together:
a pair occurrence index maps every mergeable pair to all its positions in the task's words,
the ranks in use are applied in ascending order, and each merge updates only the lists of
the pairs beside it. A word is therefore encoded once per task however often it occurs.

Null text is encoded like empty text: no tokens, and empty decoded text.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from lakeshelf.llm.texts import WordIndex, read_vocabulary, slices, spread

WORD_VOCABULARY = "word_bpe_49k.json"
#: Words of a text that are turned into ids at a time.
PART_WORDS = 1 << 17
#: Distinct words after which a task starts a new index, to bound its memory.
MAX_INDEXED_WORDS = 300_000
#: Words that wait for encoding together.
ENCODE_EVERY_BYTES = 8 << 20
#: A word of these letters, then these marks, makes two pieces at most and needs no normalising.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_MARKS = b".,;:!?|#*$%&"


class PairIndexEncoder:
    """Encodes words by a merge table, all occurrences of a pair at a time."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        table = json.loads(spec)
        model = table["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"].encode(): t["id"] for t in table["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array(
            [vocab[a + b[len(model.get("continuing_subword_prefix") or "") :]] for a, b in pairs],
            np.int64,
        )
        keys = self.left * self.size + self.right
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.final = np.array([vocab[c + suffix] for c in letters], np.int32)
        self.tokens = [b""] * self.size
        for token, i in vocab.items():
            self.tokens[i] = token.encode()
        for token, i in self.special.items():
            self.tokens[i] = token

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, or -1."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, wanted)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == wanted, self.ranks[at], -1)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pre-split pieces: all ids, and the count per piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        letters = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum(lengths)
        n = len(letters)
        if not n:
            return np.zeros(0, np.int64), lengths
        symbol = np.append(self.inner[letters], np.int32(-2))
        symbol[ends - 1] = self.final[letters[ends - 1]]
        after = np.arange(1, n + 2, dtype=np.int32)
        after[ends - 1] = n
        before = np.arange(-1, n, dtype=np.int32)
        before[ends - lengths] = -1

        occurrences: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(positions: np.ndarray) -> None:
            ranks = self._rank_of(symbol[positions], symbol[after[positions]])
            known = ranks >= 0
            positions, ranks = positions[known], ranks[known]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, found in zip(
                ranks[np.append(0, cuts)].tolist(), np.split(positions, cuts), strict=True
            ):
                if rank in occurrences:
                    occurrences[rank].append(found)
                else:
                    occurrences[rank] = [found]
                    heapq.heappush(active, rank)

        note(np.flatnonzero(after[:n] < n))
        while active:
            rank = heapq.heappop(active)
            lists = occurrences.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            a, b = self.left[rank], self.right[rank]
            at = at[(symbol[at] == a) & (symbol[after[at]] == b)]
            if a == b:
                at = _leftmost(np.unique(at), after)
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            symbol[at] = self.merged[rank]
            symbol[gone] = -1
            after[at] = following
            inside = following < n
            before[following[inside]] = at[inside]
            previous = before[at]
            note(np.concatenate((previous[previous >= 0], at[inside])))
        kept = symbol[:n] >= 0
        totals = np.concatenate(([0], np.cumsum(kept)))
        return symbol[:n][kept], totals[ends] - totals[ends - lengths]

    def _split(self, word: bytes) -> list[bytes]:
        """The pieces of any word, by the vocabulary's own normaliser and splitter."""
        text = self.tokenizer.normalizer.normalize_str(word.decode())
        spans = (span for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
        return [text[start:end].encode() for start, end in spans]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words without ASCII white space: all ids, and the count per word."""
        pieces, wanted, parts_of, special = WordIndex(), [], [], []
        for i, word in enumerate(words):
            stem = word.rstrip(_MARKS)
            if stem.isalpha() or _LETTERS.fullmatch(stem.decode()):
                lower = stem.lower() if stem.isascii() else stem.decode().lower().encode()
                wanted.append(pieces[lower])
                if len(stem) < len(word):
                    wanted.append(pieces[word[len(stem) :]])
                    parts_of.append(2)
                else:
                    parts_of.append(1)
            elif word in self.special:
                special.append(i)
                parts_of.append(0)
            else:
                parts = self._split(word)
                wanted += [pieces[part] for part in parts]
                parts_of.append(len(parts))
        tokens, counts = self.encode_pieces(list(pieces))
        ids, sizes = spread(tokens, counts, np.array(wanted, np.int64))
        owner = np.repeat(np.arange(len(words)), parts_of)
        per_word = np.bincount(owner, sizes, len(words)).astype(np.int64)
        if special:
            at = np.cumsum(per_word) - per_word
            ids = np.insert(ids, at[special], [self.special[words[i]] for i in special])
            per_word[special] = 1
        return ids, per_word


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for 256, 257, ...
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


@lru_cache(maxsize=1)
def pair_encoder(vocabulary: str) -> PairIndexEncoder:
    """One encoder for all tasks that a worker process runs with a vocabulary."""
    return PairIndexEncoder(vocabulary)


def _leftmost(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of sorted positions of a doubled symbol, those that merge from the left without overlap."""
    if len(at) < 2:
        return at
    chained = np.append(False, after[at[:-1]] == at[1:])
    index = np.arange(len(at))
    run_start = np.maximum.accumulate(np.where(chained, 0, index))
    return at[(index - run_start) % 2 == 0]


class _Task:
    """The words one task has met, with their token ids and decoded forms."""

    def __init__(self, encoder: PairIndexEncoder):
        self.encoder = encoder
        self.special = re.compile(b"|".join(map(re.escape, encoder.special)) or b"(?!)")
        self.reset()

    def reset(self) -> None:
        self.words = WordIndex()
        self.tokens = self.counts = self.starts = np.zeros(0, np.int32)

    def numbers(self, data: bytes) -> np.ndarray:
        """The word numbers of a text; special tokens stand alone as words."""
        if b"<" in data:
            data = self.special.sub(rb" \g<0> ", data)
        found = [self.words.numbers(part.split()) for part in slices(data)]
        return np.concatenate(found) if found else np.zeros(0, np.int32)

    def encode_new(self) -> None:
        known = len(self.counts)
        new = list(self.words)[known:]
        if new:
            tokens, counts = self.encoder.encode_words(new)
            self.tokens = np.concatenate((self.tokens, tokens.astype(np.int32)))
            self.counts = np.concatenate((self.counts, counts.astype(np.int32)))
            self.starts = np.cumsum(self.counts) - self.counts


    def encoded(self, numbers: np.ndarray) -> Iterator[np.ndarray]:
        """The token ids of a text in bounded parts."""
        for at in range(0, len(numbers), PART_WORDS):
            yield spread(self.tokens, self.counts, numbers[at : at + PART_WORDS], self.starts)[0]


class Decoder:
    """Turns token ids back into text: the tokens as the vocabulary writes them, space-joined."""

    def __init__(self, tokens: list[bytes]):
        self.width = np.array([len(t) + 1 for t in tokens], np.int32)
        self.starts = np.cumsum(self.width) - self.width
        self.letters = np.frombuffer(b" ".join([*tokens, b""]), np.uint8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """UTF-8 bytes with a space after every token."""
        return spread(self.letters, self.width, ids, self.starts)[0]


def encoded_texts(
    batches: Iterator[pa.RecordBatch], encoder: PairIndexEncoder, every_bytes: int = ENCODE_EVERY_BYTES
) -> Iterator[list[tuple]]:
    """Groups of (id, token ids in parts), each group encoded together."""
    task, waiting, size = _Task(encoder), [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            waiting.append((key, task.numbers(data)))
            size += len(data)
            if size >= every_bytes:
                task.encode_new()
                yield [(key, task.encoded(numbers)) for key, numbers in waiting]
                waiting, size = [], 0
                if len(task.words) > MAX_INDEXED_WORDS:
                    task.reset()
    task.encode_new()
    yield [(key, task.encoded(numbers)) for key, numbers in waiting]


def encode_texts(df: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text: the key and ``ids array<int>`` (null text: no ids).

    ``vocabulary`` is the content of a tokenizer file. Other columns are not carried.
    """

    def encode(batches):
        for group in encoded_texts(batches, pair_encoder(vocabulary)):
            for id_, parts in group:
                ids = np.concatenate([np.zeros(0, np.int32), *parts]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([pa.array([id_], kind), lists], ["key", "ids"])

    chosen = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = to_arrow_type(chosen.schema["key"].dataType)
    out = T.StructType([chosen.schema["key"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return chosen.mapInArrow(encode, out).withColumnRenamed("key", key)


def decode_ids(df: DataFrame, vocabulary: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The key and the ``text`` that the ids stand for (null or no ids: empty text)."""

    def decode(batches):
        decoder = Decoder(pair_encoder(vocabulary).tokens)
        for batch in batches:
            texts = [
                decoder.decode(np.array(x.as_py() or [], np.int64)).tobytes()[:-1].decode()
                for x in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["key", "text"])

    chosen = df.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    out = T.StructType([chosen.schema["key"], T.StructField("text", T.StringType())])
    return chosen.mapInArrow(decode, out).withColumnRenamed("key", key)


def token_digests(df: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: token count, and SHA-256 of its ids and of its decoded text.

    The ids count as little-endian unsigned 32-bit integers. A document's ids and decoded
    text are digested in parts where they are made, so they never travel.
    """

    def digest(batches):
        encoder = pair_encoder(vocabulary)
        decoder = Decoder(encoder.tokens)
        for group in encoded_texts(batches, encoder):
            rows = []
            for doc_id, parts in group:
                ids_hash, text_hash, n, rest = hashlib.sha256(), hashlib.sha256(), 0, b""
                for ids in parts:
                    ids_hash.update(ids.astype("<u4"))
                    text_hash.update(rest)
                    decoded = decoder.decode(ids)
                    text_hash.update(decoded[:-1])
                    rest = decoded[-1:].tobytes()
                    n += len(ids)
                rows.append((doc_id, n, ids_hash.hexdigest(), text_hash.hexdigest()))
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, _DIGEST_TYPES, strict=True)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return df.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


_DIGEST_TYPES = (pa.int64(), pa.int64(), pa.string(), pa.string())


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the word-level vocabulary; return the digests."""
    vocabulary = read_vocabulary(WORD_VOCABULARY)
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
