"""Align the token ids that two tokenizers give the same text, and count which ids go together.

One tokenizer is a byte-level BPE, the other a BPE of pieces with byte fallback. Each token covers
a range of the text's bytes. Where tokens of both end at the same byte, a group of tokens ends;
tokens of a group that share bytes are linked. Neither tokenizer has a token that goes on over a
space after something else, so a text is aligned in parts that begin with a space, and each
different part once in a worker.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcast.llm.words import table
from sparkcast.session import settle, ship_package

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_MARK = "▁"
ALIGNED = "at long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string"
LINKED = f"{ALIGNED}, links array<long>"
SUMMED = f"{ALIGNED}, n_links long, n_best long, count_sum long, rare array<long>"


@dataclass(frozen=True)
class AlignSettings:
    """``most_parts``: different parts of texts that a worker remembers; beyond that, it keeps the most frequent half. ``at_once``: parts
    encoded together. ``read_at_once``: bytes of text that are held split into parts. ``most_sent``: so many of the most
    frequent id pairs go to every task (24 bytes each); texts are joined with the others."""

    most_parts: int = 300_000
    at_once: int = 4000
    read_at_once: int = 1_000_000
    most_sent: int = 1_000_000


def names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def align(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Where each group between common ends begins, in the tokens of both sides; ``a`` and ``b`` hold the tokens' ends.

    Both sides end at the same byte. As long as tokens match one to one, their ends are equal at a
    fixed shift between the sides, so ever longer stretches are compared at once; where one
    differs, ever shorter ones. Then follows a group of another form, found by stepping on
    whichever side is behind, and the shift changes.
    """
    i = j = 0
    in_a, in_b = [], []
    while i < len(a):
        start, shift, step, growing = i, j - i, 1, True
        while step:
            if i + step <= len(a) and a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
                step = 2 * step if growing else step // 2
            else:
                step, growing = step // 2, False
        in_a += range(start, i)
        in_b += range(start + shift, i + shift)
        j = i + shift
        if i < len(a):
            in_a.append(i)
            in_b.append(j)
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            i, j = i + 1, j + 1
    return in_a, in_b


def linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of both sides that share bytes, and where what they share ends; ``a`` and ``b`` hold the tokens' ends."""
    ends = np.sort(np.concatenate([a, b]), kind="stable")  # merges the two
    ends = ends[np.diff(ends, prepend=-1) > 0]
    return np.searchsorted(a, ends), np.searchsorted(b, ends), ends


def byte_of() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for
    themselves, the others, in order, for letters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def piece_bytes(piece: str, is_byte: bool) -> bytes:
    return bytes([int(piece[3:5], 16)]) if is_byte else piece.replace(SPACE_MARK, " ").encode()


class Aligner:
    """Remembers each different part of the texts: its groups, token counts and links."""

    def __init__(self, vocabulary: str, pieces: bytes, st: AlignSettings):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        letters = byte_of()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in json.loads(vocabulary)["model"]["vocab"].items()
                 if all(c in letters for c in token)}
        encoding = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a, self.a_text = encoding.encode_ordinary, encoding.decode_bytes
        model = SentencePieceProcessor(model_proto=pieces)
        self.b = model.encode
        self.b_bytes = [piece_bytes(model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size())]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.names = list(map(str, range(max(len(self.a_sizes), len(self.b_sizes)))))
        self.st = st
        self.clear()

    def clear(self) -> None:
        self.known: dict = {}
        self.groups: list[str] = []
        self.sizes = array("q")  # three for each part: tokens of both sides, and groups
        self.links = array("q")
        self.ends = array("q", [0])
        self.changed: set[int] = set()
        self.uses = np.zeros(0, np.int64)  # how often texts had each part

    def forget(self) -> None:
        """Keep the parts that texts have most often, at most half as many as may be remembered, and forget the others."""
        half = max(self.st.most_parts // 2, 1)
        keep = self.uses > np.partition(self.uses, -half)[-half]
        keep[list(self.changed)] = False
        kept = np.flatnonzero(keep)
        place = np.where(keep, np.cumsum(keep) - 1, -1).tolist()
        known = {k: place[i] for k, i in self.known.items() if place[i] >= 0}
        groups, sizes = [self.groups[i] for i in kept.tolist()], np.array(self.sizes).reshape(-1, 3)[kept]
        links, ends = links_of(np.array(self.links, np.int64), np.array(self.ends), kept)
        uses = self.uses[kept] // 2  # so that parts which no longer come are forgotten later
        self.clear()
        self.known, self.groups, self.uses = known, groups, uses
        self.sizes.frombytes(sizes.tobytes())
        self.links.frombytes(links.tobytes())
        self.ends = array("q", ends.tobytes())

    def learn(self, keys: list, parts: list[str]) -> None:
        """Encode and align parts in one go; where a tokenizer changes the text, find the parts that it changes."""
        joined = " ".join(parts)
        text = f" {joined}".encode()
        a, b = self.a(f" {joined}"), self.b(joined)
        if self.a_text(a) != text or b"".join(map(self.b_bytes.__getitem__, b)) != text:
            if len(parts) > 1:
                half = len(parts) // 2
                self.learn(keys[:half], parts[:half])
                self.learn(keys[half:], parts[half:])
                return
            a, b = [], []
            self.changed.add(len(self.groups))
        a_ids, b_ids = np.array(a, np.int64), np.array(b, np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        in_a, in_b = align(a_ends.tolist(), b_ends.tolist())
        a_names, b_names = list(map(self.names.__getitem__, a)), list(map(self.names.__getitem__, b))
        groups = [f"{a_names[i]}|{b_names[j]}" if k - i == m - j == 1 else f"{','.join(a_names[i:k])}|{','.join(b_names[j:m])}"
                  for i, k, j, m in zip(in_a, [*in_a[1:], len(a)], in_b, [*in_b[1:], len(b)])]
        # Every part ends with a token of both sides.
        ends = np.cumsum([len(p.encode()) + 1 for p in parts])
        if not a:
            ends[:] = 0
        from_a, from_b, link_ends = linked(a_ends, b_ends)
        pairs = a_ids[from_a] << 32 | b_ids[from_b]
        in_groups = np.searchsorted(a_ends[np.array([*in_a[1:], len(a)][:len(in_a)], np.int64) - 1], ends, side="right")
        counts = [np.searchsorted(x, ends, side="right") for x in (a_ends, b_ends)] + [in_groups]
        sizes = np.diff(np.stack(counts), prepend=0).T
        self.known.update(zip(keys, range(len(self.groups), len(self.groups) + len(keys))))
        bounds = [0, *in_groups.tolist()]
        self.groups += [";".join(groups[begin:end]) for begin, end in zip(bounds, bounds[1:])]
        self.sizes.frombytes(sizes.astype(np.int64).tobytes())
        self.ends.frombytes((len(self.links) + np.searchsorted(link_ends, ends, side="right")).astype(np.int64).tobytes())
        self.links.frombytes(pairs.tobytes())

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the parts of all texts, one text after another, and where each text ends. Texts
        whose bytes a tokenizer changes, and empty ones, have no parts."""
        if len(self.known) > self.st.most_parts:
            self.forget()
        new, split = {}, [text.split(" ") if text else [] for text in texts]
        for i, words in enumerate(split):
            missing = set(words).difference(self.known)
            if not all(w and not w[-1].isspace() for w in missing):
                split[i] = whole_parts(words)
                missing = set(split[i]).difference(self.known)
            new.update(dict.fromkeys(missing))
        words = [k for k in new if isinstance(k, str)]
        for i in range(0, len(words), self.st.at_once):
            self.learn(words[i:i + self.st.at_once], words[i:i + self.st.at_once])
        for k in new:
            if not isinstance(k, str):
                self.learn([k], [k[0]])
        parts, ends = [], [0]
        for words in split:
            found = list(map(self.known.__getitem__, words))
            if not self.changed or self.changed.isdisjoint(found):
                parts += found
            ends.append(len(parts))
        numbers = np.array(parts, np.int64)
        uses = np.bincount(numbers, minlength=len(self.groups))
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        return numbers, np.array(ends)


def links_of(links: np.ndarray, bounds: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links of some parts, one part after another, and where each part's links end, after a 0."""
    n = bounds[parts + 1] - bounds[parts]
    ends = np.concatenate([[0], np.cumsum(n)])
    return links[np.repeat(bounds[parts] - ends[:-1], n) + np.arange(ends[-1])], ends


def whole_parts(words: list[str]) -> list:
    """What stood between spaces, put together again where white space comes before a space.

    Only the last part may end in white space. It is a tuple, apart from parts that other texts go on after.
    """
    parts, going_on = [], False
    for w in words:
        if going_on:
            parts[-1] += f" {w}"
        else:
            parts.append(w)
        going_on = not w or w[-1].isspace()
    if going_on:
        if not parts[-1]:  # a single space at the end
            parts[-2:] = [f"{parts[-2]} "]
        parts[-1] = (parts[-1],)
    return parts


@lru_cache(maxsize=1)
def aligner_of(vocabulary: str, pieces: bytes, st: AlignSettings) -> Aligner:
    """The aligner of this Python worker; what it remembers serves all of the worker's tasks."""
    return Aligner(vocabulary, pieces, st)


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the values before each end and after the one before it."""
    total = np.concatenate([[0], np.cumsum(values)])[ends]
    return total[1:] - total[:-1]


def slices(batch: pa.RecordBatch, sizes: pa.Array, size: int):
    """A batch's rows in runs whose ``sizes`` add up to about ``size``; a larger row is a run of its own."""
    filled = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(filled // size, prepend=0))
    for start, end in zip([0, *cuts], [*cuts, len(filled)]):
        if end > start:
            yield batch.slice(start, end - start)


def link_texts(texts: DataFrame, tokenizers, st: AlignSettings) -> DataFrame:
    """Per text its token counts, its groups' number and digest, and ``links``: the pair of ids of each link.

    A pair is ``a << 32 | b``.
    """
    def run(batches):
        aligner = aligner_of(*tokenizers.value, st)
        for b in (part for batch in batches for part in slices(batch, pc.binary_length(batch.column("text")), st.read_at_once)):
            parts, ends = aligner.read(b.column("text").to_pylist())
            linked, link_ends = links_of(np.array(aligner.links, np.int64), np.array(aligner.ends), parts)
            sizes = np.array(aligner.sizes).reshape(-1, 3)[parts].T
            numbers, groups = parts.tolist(), aligner.groups
            joined = (";".join([groups[k] for k in numbers[i:j]]) for i, j in zip(ends.tolist(), ends[1:].tolist()))
            digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in joined]
            yield pa.RecordBatch.from_arrays(
                [b.column("at"), b.column("doc_id"), *(pa.array(sums(v, ends)) for v in sizes), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(pa.array(link_ends[ends], pa.int32()), pa.array(linked))], names(LINKED))

    return texts.mapInArrow(run, LINKED)


def count_pairs(links: DataFrame) -> DataFrame:
    """``pair, n, best``: how often ids are linked in all texts, and whether no id is linked more often
    to the pair's second one."""
    pairs = settle(links.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "id-pairs")
    b = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).alias("b")
    most = pairs.groupBy(b).agg(F.max("n").alias("most"))  # no more rows than the second vocabulary has ids
    return pairs.withColumn("b", b).join(F.broadcast(most), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def least_sent(pairs: DataFrame, most: int) -> int:
    """The smallest power of two such that at most ``most`` pairs are linked as often."""
    sizes = pairs.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count(F.lit(1)).alias("pairs")).collect()
    total, least = 0, 1 << 62
    for power, n in sorted(((r["power"], r["pairs"]) for r in sizes), reverse=True):
        total += n
        if total > most:
            break
        least = 1 << power
    return least


def sum_links(links: DataFrame, frequent, st: AlignSettings) -> DataFrame:
    """Per text the sums over its links. Links that are not among the ``frequent`` ones are not in the
    sums yet but listed in ``rare``."""
    def run(batches):
        aligner_of.cache_clear()  # this worker may still remember parts of texts
        pairs, counts, best = frequent.value
        for b in (part for batch in batches for part in slices(batch, pc.list_value_length(batch.column("links")), st.read_at_once // 4)):
            column = b.column("links")
            linked, ends = column.flatten().to_numpy(), column.offsets.to_numpy() - column.offsets[0].as_py()
            place = np.minimum(np.searchsorted(pairs, linked), len(pairs) - 1)
            known = pairs[place] == linked
            rare_ends = np.concatenate([[0], np.cumsum(~known)])[ends]
            yield pa.RecordBatch.from_arrays(
                [*(b.column(c) for c in names(LINKED)[:-1]), pa.array(np.diff(ends).astype(np.int64)),
                 pa.array(sums(np.where(known, best[place], 0), ends)), pa.array(sums(np.where(known, counts[place], 0), ends)),
                 pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(linked[~known]))], names(SUMMED))

    return links.mapInArrow(run, SUMMED)


def align_tokens(docs: DataFrame, vocabulary_file: str, piece_file: str, settings: AlignSettings | None = None) -> DataFrame:
    """Alignment of every row of ``docs`` (``doc_id, text``), each text with a space before it.

    Returns ``doc_id, n_a, n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose pair of ids is the most
    frequent of its second id in all texts, ties included), ``count_sum`` (how often the
    links' pairs are linked in all texts, summed up) and ``groups_sha256``, the digest of the
    groups as ``a1,a2|b1;a3|b2,b3``. Names of special tokens in a text are plain text. Null and
    empty texts, and texts that a tokenizer changes, have no tokens, zeros and ''. Repeated rows count each.
    """
    st = settings or AlignSettings()
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary_file, encoding="utf-8") as v, open(piece_file, "rb") as p:
        tokenizers = spark.sparkContext.broadcast((v.read(), p.read()))
    texts = docs.select(F.monotonically_increasing_id().alias("at"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    links = settle(link_texts(texts, tokenizers, st), "links")
    pairs = settle(count_pairs(links), "id-pairs")
    least = least_sent(pairs, st.most_sent)
    sent = pairs.where(F.col("n") >= least).orderBy("pair").toPandas()
    columns = [sent[c].to_numpy(np.int64) for c in ("pair", "n", "best")] if len(sent) else [np.array([x]) for x in (-1, 0, 0)]
    found = settle(sum_links(links, spark.sparkContext.broadcast(columns), st), "aligned")
    rare = (found.select("at", F.explode("rare").alias("pair")).join(pairs.where(F.col("n") < least), "pair")
            .groupBy("at").agg(F.sum("n").alias("more"), F.sum(F.col("best").cast("long")).alias("more_best")))
    found = found.join(rare, "at", "left")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a piece vocabulary on every document."""
    files = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"),
                        os.path.join(files, "piece_bpe_32k.model"))
