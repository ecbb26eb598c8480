"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Encoding keeps an agenda of adjacent symbol pairs ordered by the score of the
piece that they would form (ties: leftmost first), and merges the best pair
until none forms a piece.  Pieces never span the end of one word and the start
of the next, so the agenda runs once for each distinct word of a batch, for all
of them side by side; a very long word gets a heap of its own.  The library
encodes the same words of each Arrow batch as a check, and a difference is an
error.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.llm.text import gather_runs, pieces, prefix_hashes, range_hashes, text_bytes
from specflow.session import read_table

BATCH_BYTES = 4 << 20  # text whose distinct words are encoded together
HANDED_BYTES = 1 << 20  # text whose ids are handed on together
HASHED_BYTES = 2 << 20  # text hashed at a time
REMEMBERED_WORDS = 200_000  # distinct words that a Python worker keeps from batch to batch
CHECKED_WORDS = 50  # words that the library encodes as one text when it checks them
LONG_WORD = 400  # symbols from which a word gets a heap of its own
NONE = np.int64(1) << 60
SPACE = "▁"  # how pieces write a space


class PieceCodec:
    """Encodes and decodes with the vocabulary of a SentencePiece BPE model file.

    The model must leave texts as they are but for one space put in front, and
    have byte pieces for characters outside its vocabulary.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        size = self.size = self.library.get_piece_size()
        names = [self.library.id_to_piece(i) for i in range(size)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(size)]
        self.bytes = {int(name[3:5], 16): i for i, name in enumerate(names) if self.library.is_byte(i)}
        if len(self.bytes) != 256 or self.library.encode("A  ﬁ ", out_type=str)[0] != SPACE + "A" or self.library.decode(self.library.encode("A  ﬁ ")) != "A  ﬁ ":
            raise ValueError(f"{path} normalises texts or has no byte pieces")
        ids = {name: i for i, name in enumerate(names) if not special[i]}
        order = np.argsort(np.array([-self.library.get_score(i) for i in range(size)]), kind="stable")
        rank = np.empty(size, dtype=np.int64)
        rank[order] = np.arange(size)
        self.rank_to_id = order
        points = sorted((ord(name), i) for name, i in ids.items() if len(name) == 1)
        self.points = np.array([p for p, _ in points])
        self.point_ids = np.array([i for _, i in points])
        pairs = sorted((ids[name[:k]] * size + ids[name[k:]], rank[i]) for name, i in ids.items() for k in range(1, len(name)) if name[:k] in ids and name[k:] in ids)
        self.pair_keys = pd.Index(np.array([k for k, _ in pairs], dtype=np.int64))
        self.pair_ranks = np.array([r for _, r in pairs] + [NONE], dtype=np.int64)  # the last is for pairs that form no piece
        inside = {c for name in ids if len(name) > 1 for c in name}
        self.apart = np.array([b < 128 and b != 0x20 and chr(b) not in inside for b in range(256)])
        if any(a != SPACE and b == SPACE for name in ids for a, b in zip(name, name[1:])):
            raise ValueError(f"{path} has pieces that span words")
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()
        self.piece_bytes = [b"" if special[i] else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        self.unknown = self.library.unk_id()
        for value, i in self.bytes.items():
            self.piece_bytes[i] = bytes([value])
        self.forget()

    def forget(self) -> None:
        """Drop the words remembered from earlier batches."""
        self.known = pd.Index(np.zeros(0, dtype=np.uint64))
        self.ids = np.zeros(0, dtype=np.int32)
        self.counts = np.zeros(0, dtype=np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank by score of the piece that each pair of symbols forms, or NONE."""
        keys = np.where((left < self.size) & (right < self.size), left * self.size + right, -1)
        return self.pair_ranks[self.pair_keys.get_indexer(keys)]

    def merge_all(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the best pair of every word at once until no word has a pair left."""
        done_symbols, done_words = [], []
        words = np.repeat(np.arange(len(counts)), counts)
        ranks = np.full(len(symbols), NONE)
        same = np.flatnonzero(words[:-1] == words[1:])
        ranks[same] = self.ranks(symbols[same], symbols[same + 1])
        while len(symbols):
            firsts = np.flatnonzero(np.diff(words, prepend=-1))
            sizes = np.diff(firsts, append=len(words))
            best = np.minimum.reduceat(ranks, firsts)
            open_ = np.repeat(best < NONE, sizes)
            done_symbols.append(symbols[~open_])
            done_words.append(words[~open_])
            symbols, words, ranks, best = symbols[open_], words[open_], ranks[open_], np.repeat(best, sizes)[open_]
            at = np.flatnonzero(ranks == best)
            at = at[np.diff(words[at], prepend=-1) > 0]  # the leftmost of equal pairs
            symbols[at] = self.rank_to_id[ranks[at]]
            kept = np.ones(len(symbols), dtype=bool)
            kept[at + 1] = False
            moved = np.cumsum(kept) - 1
            symbols, words, ranks = symbols[kept], words[kept], ranks[kept]
            at = moved[at]
            changed = np.zeros(len(symbols), dtype=bool)  # pairs with a merged symbol on either side
            changed[at] = changed[at[at > 0] - 1] = True
            stale = np.flatnonzero(changed)
            ranks[stale] = NONE
            stale = stale[stale + 1 < len(symbols)]
            stale = stale[words[stale] == words[stale + 1]]
            ranks[stale] = self.ranks(symbols[stale], symbols[stale + 1])
        words = np.concatenate([*done_words, np.zeros(0, dtype=np.int64)])
        order = np.argsort(words, kind="stable")
        return np.concatenate([*done_symbols, np.zeros(0, dtype=np.int64)])[order], np.bincount(words, minlength=len(counts))

    def merge_one(self, symbols: np.ndarray) -> np.ndarray:
        """The same for one long word, with a heap as its agenda."""
        values = symbols.tolist()
        left, right = list(range(-1, len(values) - 1)), [*range(1, len(values)), -1]
        ranks = self.ranks(symbols[:-1], symbols[1:]).tolist()
        agenda = [(rank, i, values[i], values[i + 1]) for i, rank in enumerate(ranks) if rank < NONE]
        heapq.heapify(agenda)
        while agenda:
            rank, i, a, b = heapq.heappop(agenda)
            j = right[i]
            if values[i] != a or j < 0 or values[j] != b:
                continue  # one of the two has been merged meanwhile
            values[i], values[j], right[i] = int(self.rank_to_id[rank]), -1, right[j]
            if right[i] >= 0:
                left[right[i]] = i
            for p, q in ((left[i], i), (i, right[i])):
                if p >= 0 and q >= 0 and values[p] < self.size and values[q] < self.size:
                    found = self.pair_ranks[self.pair_keys.get_indexer([values[p] * self.size + values[q]])[0]]
                    if found < NONE:
                        heapq.heappush(agenda, (int(found), p, values[p], values[q]))
        return np.array([v for v in values if v >= 0], dtype=np.int64)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and how many each has; spaces are part of the words."""
        points = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), dtype="<u4").astype(np.int64)
        counts = np.array([len(word) for word in words], dtype=np.int64)
        slot = np.minimum(np.searchsorted(self.points, points), len(self.points) - 1)
        symbols = np.where(self.points[slot] == points, self.point_ids[slot], self.size + points)  # above size: no piece
        offsets = np.concatenate([[0], np.cumsum(counts)])
        long = np.flatnonzero(counts > LONG_WORD)
        short = counts <= LONG_WORD
        merged, sizes = self.merge_all(symbols[np.repeat(short, counts)], counts[short])
        if len(long):
            parts, own = np.split(merged, np.cumsum(sizes)[:-1]) if len(sizes) else [], [self.merge_one(symbols[offsets[i] : offsets[i + 1]]) for i in long]
            every: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(words)
            for i, part in [*zip(np.flatnonzero(short), parts), *zip(long, own)]:
                every[i] = part
            merged, sizes = np.concatenate(every), np.array([len(part) for part in every])
        return self.spell(merged, sizes)

    def spell(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters outside the vocabulary as byte pieces."""
        odd = np.flatnonzero(symbols >= self.size)
        if not len(odd):
            return symbols.astype(np.int32), counts
        spelled = [[self.bytes[b] for b in chr(point - self.size).encode()] for point in symbols[odd].tolist()]
        lengths = np.ones(len(symbols), dtype=np.int64)
        lengths[odd] = [len(x) for x in spelled]
        ids = np.repeat(symbols, lengths)
        starts = (np.cumsum(lengths) - lengths)[odd]
        for start, own in zip(starts.tolist(), spelled):
            ids[start : start + len(own)] = own
        words = np.repeat(np.arange(len(counts)), counts)
        return ids.astype(np.int32), np.bincount(words, weights=lengths, minlength=len(counts)).astype(np.int64)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words, check them against the library and remember their ids."""
        ids, counts = self.encode_words(words)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        # Each check text opens with "a"; words follow it directly if they open with a space, else after a line break.
        own = [ids[a:b].tolist() for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
        blank = [i for i, word in enumerate(words) if not word.strip(" ")]
        spaced = [i for i, word in enumerate(words) if word[0] == " " and word.strip(" ")]
        bare = [i for i, word in enumerate(words) if word[0] != " "]
        groups = [([i], "") for i in blank]
        groups += [(part[at : at + CHECKED_WORDS], gap) for part, gap in ((spaced, ""), (bare, "\n")) for at in range(0, len(part), CHECKED_WORDS)]
        opening, line = self.library.encode("a"), self.library.encode("a\n")[1:]
        coded = self.library.encode(["a" + "".join(gap + words[i] for i in group) for group, gap in groups], num_threads=1)
        for (group, gap), found in zip(groups, coded):
            if found != opening + [i for at in group for i in (line + own[at] if gap else own[at])]:
                raise ValueError("ids differ from those of the sentencepiece library")
        self.known = self.known.append(pd.Index(hashes))
        self.ids = np.concatenate([self.ids, ids])
        self.counts = np.concatenate([self.counts, counts])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, without begin and end ids, and the offsets of each text's ids."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ").cast(pa.large_string())
        filled = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())), texts, pa.scalar("", pa.large_string()))
        data, offsets = text_bytes(filled)
        if not len(data):
            return np.zeros(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
        space, apart = data == 0x20, self.apart[data]
        cut = np.ones(len(data) + 1, dtype=bool)
        cut[1:-1] = (space[1:] & ~space[:-1]) | apart[1:] | apart[:-1]
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        starts, ends = bounds[:-1], bounds[1:]
        hashes = np.empty(len(starts), dtype=np.uint64)
        for at in range(0, len(data), HASHED_BYTES):
            low, high = np.searchsorted(starts, [at, at + HASHED_BYTES])
            if low < high:
                sums = prefix_hashes(data[at : ends[high - 1]])
                hashes[low:high] = range_hashes(sums, starts[low:high] - at, ends[low:high] - at)
        codes, distinct = pd.factorize(hashes)
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        new = np.flatnonzero(self.known.get_indexer(distinct) < 0)
        if len(new):
            first = np.empty(len(distinct), dtype=np.int64)
            first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            first, raw = first[new], data.tobytes()
            self.learn(distinct[new], [raw[s:e].decode("utf-8") for s, e in zip(starts[first].tolist(), ends[first].tolist())])
        place = self.known.get_indexer(distinct)
        begins = np.cumsum(self.counts) - self.counts
        lengths = self.counts[place][codes]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        return gather_runs(self.ids, begins[place][codes], lengths), totals[np.searchsorted(starts, offsets)]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; begin and end ids vanish, and so does the space put in front."""
        if self.unknown in ids:
            return self.library.decode(ids)
        data = b"".join(map(self.piece_bytes.__getitem__, ids))
        try:
            text = data.decode("utf-8")
        except UnicodeDecodeError:
            return self.library.decode(ids)  # broken byte pieces, which no encoded text has
        return text[1:] if text[:1] == " " else text


_codecs: dict[str, PieceCodec] = {}


def codec(path: str) -> PieceCodec:
    """The codec of a model file, loaded once per Python worker."""
    if path not in _codecs:
        _codecs[path] = PieceCodec(path)
    return _codecs[path]


def encode_pieces(documents: DataFrame, model_file: str, text: str = "text", decode: bool = False, keep: Sequence[str] | None = None) -> DataFrame:
    """``documents`` with ``piece_ids``, begin and end ids included, and with ``decoded`` text if asked for.

    Every whole text is encoded; null counts as empty and gives the begin and
    end ids alone.  ``keep`` lists the columns to hand on, all by default.  A
    column named like a new one is replaced.  The model file must be readable at
    the same path on every executor.
    """
    added = {"piece_ids": "array<int>"} | ({"decoded": "string"} if decode else {})
    kept = [c for c in (documents.columns if keep is None else keep) if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        for batch in batches:
            for part in pieces(batch, text, HANDED_BYTES):
                ids, offsets = own.encode(part.column(text))
                ids = np.insert(ids, np.stack([offsets[:-1], offsets[1:]], 1).ravel(), np.tile([own.begin, own.end], len(part)))
                offsets = offsets + 2 * np.arange(len(offsets))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                columns = [*(part.column(c) for c in kept), lists]
                if decode:  # text by text, as lists of Python numbers take many times the room
                    columns.append(pa.array((own.decode(ids[a:b].tolist()) for a, b in zip(offsets.tolist(), offsets[1:].tolist())), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*kept, *added])

    fields = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in kept] + [f"{c} {kind}" for c, kind in added.items()]
    return documents.select(*dict.fromkeys([*kept, text])).mapInArrow(run, ", ".join(fields))


def piece_digests(documents: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens, ids_sha256, decoded_sha256``: digests of each text's ids and of the text decoded from them.

    The ids are digested as little-endian unsigned 32-bit integers, without
    leaving the task that makes them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        for batch in batches:
            for part in pieces(batch, "text", BATCH_BYTES):
                ids, offsets = own.encode(part.column("text"))
                rows: list[tuple[int, str, str]] = []
                for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
                    coded = np.concatenate([[own.begin], ids[a:b], [own.end]]).astype("<u4")
                    decoded = own.decode(coded.tolist())
                    rows.append((len(coded), hashlib.sha256(coded.tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
                counts, digests, texts = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(counts, pa.int64()), pa.array(digests), pa.array(texts)], [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document with the 32k piece vocabulary and report length and digests."""
    model_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_digests(read_table(spark, folder, "documents"), model_file)
