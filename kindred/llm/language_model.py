"""Score texts with a hidden Markov language model learned from the corpus.

Hidden states stand for kinds of text (languages, registers); each word comes from the state at
its place. Every word of the corpus has expected counts of its own by state, and texts are read
whole, so what is learned grows with the corpus.

The corpus is stored once as blocks of documents with the distinct words of each block. One
Baum-Welch pass is one job of two shuffles: blocks compute expected counts for their words, the
counts of a word meet in the part of the vocabulary that its hash falls in, and their sums go back
to the blocks that hold the word. A shuffled row carries the words that one block has in one part.
The driver sees only totals by state and moves between states.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.quality import fold
from kindred.llm.text import LOWER, NOT_SPACE, Block, blocks, concat_ranges, span_hashes, table, word_bounds
from kindred.session import cut_lineage, recorded_copies, remove_copies, ship_package

STATES = 8
PASSES = 6
PRIOR = 2_000.0
"""Every state starts with so many words of the corpus's average text."""
AVERAGE = 0.02
"""Share of average text in what every state says; words too rare to tell states apart need it."""
BLOCK_TOKENS = 2_000_000
"""Tokens of a block, about; a longer text is a block of its own."""
PART_WORDS = 500_000
"""Words that blocks send to one part of the vocabulary, about; more words make more parts."""
PASSAGE = 1024
"""Longer texts are computed in passages side by side, with the states carried exactly over their edges."""
BATCH = 500_000
"""Tokens computed at once."""

END = np.uint64(0)  # the token after each text; no word has this code


def word_codes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all tokens, A-Z in lower case, each text followed by END, and the number of tokens of each text."""
    data = LOWER[block.data]
    start, end, first = word_bounds(data, block.bounds, NOT_SPACE)
    return np.insert(span_hashes(data, start, end), first[1:], END), np.diff(first) + 1


def distinct(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different words in ascending order, and each word's place among them. Only the different ones are sorted."""
    found = pa.array(words).dictionary_encode()
    order = np.argsort(found.dictionary.to_numpy())
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return found.dictionary.to_numpy()[order], rank.take(found.indices.to_numpy())


def pack(values: np.ndarray) -> bytes:
    """Compress rows of numbers column by column and byte by byte: most are small or near each other."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1)
    return len(values).to_bytes(8, "little") + pa.compress(np.ascontiguousarray(raw.T).tobytes(), "zstd", asbytes=True)


def unpack(packed: pa.Buffer, kind: str, width: int = 1) -> np.ndarray:
    """The rows given to :func:`pack`, of ``width`` numbers each (one: a flat array)."""
    n, step = int.from_bytes(packed[:8], "little"), width * np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(packed[8:], n * step, "zstd"), np.uint8).reshape(step, n)
    return np.ascontiguousarray(raw.T).view(kind).reshape((n, width) if width > 1 else n)


def store_blocks(docs: DataFrame, key: str, text: str, held_out: str) -> DataFrame:
    """Write the corpus as blocks of documents that are all held out or all not.

    ``words`` are a block's distinct tokens in ascending order and ``n`` their counts; ``places``
    gives each token's word by its rank in descending order of ``n``.
    """
    limit = BLOCK_TOKENS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = {False: [], True: []}
        number = TaskContext.get().partitionId() << 32

        def stored(held: bool) -> pa.RecordBatch:
            nonlocal number
            codes, sizes, ids = zip(*waiting[held])
            waiting[held] = []
            words, place = distinct(np.concatenate(codes))
            n = np.bincount(place)
            rank = np.empty(len(words), np.int64)
            rank[by_count(n)] = np.arange(len(words))
            number += 1
            ids = pa.concat_arrays(ids)
            return pa.record_batch({
                "block": pa.array([number]), "held_out": pa.array([held]), "n_tokens": pa.array([len(place)]), "n_words": pa.array([len(words)]),
                "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), "sizes": pa.array([pack(np.concatenate(sizes).astype("<i8"))]),
                "places": pa.array([pack(rank[place].astype("<u4"))]), "words": pa.array([words.tobytes()]), "n": pa.array([pack(n.astype("<u4"))])})

        for block in blocks(batches):
            codes, sizes = word_codes(block)
            flags = block.rows.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            for held in np.unique(flags).tolist():
                chosen = flags == held
                waiting[held].append((codes[np.repeat(chosen, sizes)], sizes[chosen], block.rows.column("key").filter(pa.array(chosen))))
                if sum(len(codes) for codes, *_ in waiting[held]) >= limit:
                    yield stored(held)
        for held in (False, True):
            if waiting[held]:
                yield stored(held)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"))
    return cut_lineage(rows.mapInArrow(run, f"block long, held_out boolean, n_tokens long, n_words long, ids array<{docs.schema[key].dataType.simpleString()}>, "
                                            "sizes binary, places binary, words binary, n binary"), "text-blocks")


def by_count(n: np.ndarray) -> np.ndarray:
    """Words in the order that ``places`` counts them."""
    return np.argsort(-n.astype(np.int64), kind="stable")


@dataclass(frozen=True)
class Model:
    """``start`` of texts and ``moves`` between states, and the training tokens that each state explains.

    ``totals`` are all of them and ``rare`` those whose word occurs once. ``tokens`` and
    ``distinct`` count all training tokens and their words.
    """

    start: np.ndarray
    moves: np.ndarray
    totals: np.ndarray
    rare: np.ndarray
    tokens: int
    distinct: int
    passage: int = PASSAGE

    def lifts(self, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """How much likelier each state makes a word than the average text does.

        ``shares`` divides a word's ``counts`` over the states. As in the average text every word,
        and one for all unseen ones, is counted half a time more, but more than that in states
        where rare words are common. Weighted with the average text's probabilities, a state's
        lifts have a mean of 1.
        """
        counts, half = counts[:, None].astype(np.float64), 0.5 * (self.distinct + 1)
        own = (shares * counts + PRIOR * counts / max(self.tokens, 1)) / (self.totals + PRIOR) * self.tokens
        novel = (self.rare + 1) / (self.totals + PRIOR) * (self.tokens + PRIOR) / (self.rare.sum() + 1)
        own = (own + 0.5 * novel) * (self.tokens + half) / (self.tokens + half * novel)
        return (1 - AVERAGE) * own / (counts + 0.5) + AVERAGE

    def forward(self, likely: np.ndarray, enter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scaled forward recursion over (places, states, sequences): states given the text so far, and each token's lift."""
        ahead, scale, moves = np.empty_like(likely), np.empty((len(likely), likely.shape[2]), likely.dtype), self.moves.T.astype(likely.dtype)
        for t, (now, total) in enumerate(zip(ahead, scale)):
            np.multiply(moves @ ahead[t - 1] if t else enter, likely[t], out=now)
            now.sum(axis=0, out=total)
            now /= total
        return ahead, scale

    def through(self, likely: np.ndarray) -> np.ndarray:
        """Weights of the last token's state by that of the first, for each sequence up to a factor of its own."""
        states, n = likely.shape[1:]
        likely = likely / likely.max(axis=1, keepdims=True)  # so that products only shrink, and need scaling now and then
        moves = self.moves.T.astype(likely.dtype)
        now = np.eye(states, dtype=likely.dtype)[:, :, None] * likely[0][:, None]  # by last state, first state and sequence
        for t in range(1, len(likely)):
            now = (moves @ now.reshape(states, -1)).reshape(states, states, n)
            now *= likely[t][:, None]
            if t % 4 == 0:
                now /= now.max(axis=(0, 1))
        return (now / now.max(axis=(0, 1))).transpose(2, 1, 0)

    def passages(self, lifts: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> Passages:
        """Cut texts into passages and find the states at their edges from the texts on both sides."""
        states = len(self.start)
        pieces = -(-sizes // self.passage)
        last = np.cumsum(pieces)
        number = concat_ranges(np.zeros(len(pieces), np.int64), pieces)
        at = np.repeat(np.cumsum(sizes) - sizes, pieces) + number * self.passage
        size = np.minimum(np.repeat(sizes, pieces) - number * self.passage, self.passage)
        n = len(at)
        out = Passages(np.vstack([lifts, np.ones(states, lifts.dtype)]), places, at, size, np.repeat(np.arange(len(sizes)), pieces), number == 0,
                       np.tile(self.start, (n, 1)), np.zeros((n, states)), np.ones((n, states)))
        long = np.repeat(pieces > 1, pieces)
        if not long.any():
            return out
        through = np.zeros((n, states, states))  # from the state at a passage's first token to that at its last
        for some in out.batches(np.flatnonzero(long), BATCH):
            through[some] = self.through(out.observed(some)[1])
        for k in range(1, int(pieces.max())):
            now = (last - pieces + k)[pieces > k]
            state = np.einsum("ni,nij->nj", out.enter[now - 1], through[now - 1])
            out.before[now] = state / state.sum(axis=1, keepdims=True)
            out.enter[now] = out.before[now] @ self.moves
        for k in range(int(pieces.max()) - 1, 0, -1):
            now = (last - pieces + k)[pieces > k]
            value = np.einsum("nij,nj->ni", through[now], out.leave[now]) @ self.moves.T
            out.leave[now - 1] = value / (out.before[now] * value).sum(axis=1, keepdims=True)
        return out

    def log_lifts(self, lifts: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """log10 of how much likelier the model makes each whole text than the average text does."""
        cut = self.passages(lifts, places, sizes)
        out = np.zeros(len(sizes))
        for some in cut.batches(np.arange(len(cut.at)), BATCH):
            _, scale = self.forward(cut.observed(some)[1], cut.enter[some].T)
            np.add.at(out, cut.of[some], np.log10(scale).sum(axis=0))
        return out

    def expected_counts(self, lifts: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts over whole texts: starts, moves, and each word's tokens by state."""
        cut = self.passages(lifts, places, sizes)
        starts, moves, words = np.zeros(len(self.start)), np.zeros(self.moves.shape), np.zeros((len(lifts), len(self.start)))
        change = self.moves.astype(lifts.dtype)
        for some in cut.batches(np.arange(len(cut.at)), BATCH):
            observed, likely = cut.observed(some)
            ahead, scale = self.forward(likely, cut.enter[some].T.astype(lifts.dtype))
            before, back = cut.before[some].T.astype(lifts.dtype), cut.leave[some].T.astype(lifts.dtype)
            ended = np.searchsorted(cut.size[some], np.arange(len(observed)), side="right")  # a batch is in ascending order of size
            for t in range(len(observed) - 1, -1, -1):
                come = likely[t] * back
                come /= scale[t]
                ahead[t] *= back
                moves += (ahead[t - 1] if t else before)[:, ended[t] :] @ come[:, ended[t] :].T
                back = change @ come
            starts += ahead[0][:, cut.first[some]].sum(axis=1)
            for k in range(len(starts)):
                words[:, k] += np.bincount(observed.ravel(), ahead[:, k].astype(np.float64).ravel(), len(lifts) + 1)[:-1]
        return starts, moves * self.moves, words


@dataclass(frozen=True)
class Passages:
    """Passages of texts: where they begin, their sizes and texts, and the states at their edges.

    ``enter`` is expected at the first token, ``before`` at the token before it (none for a
    text's first passage), and ``leave`` weighs the last token's states by what follows.
    """

    lifts: np.ndarray
    places: np.ndarray
    at: np.ndarray
    size: np.ndarray
    of: np.ndarray
    first: np.ndarray
    enter: np.ndarray
    before: np.ndarray
    leave: np.ndarray

    def batches(self, chosen: np.ndarray, tokens: int) -> Iterator[np.ndarray]:
        """``chosen`` passages in ascending order of size, about ``tokens`` at a time."""
        chosen = chosen[np.argsort(self.size[chosen], kind="stable")]
        cuts = np.flatnonzero(np.diff(np.cumsum(self.size[chosen]) // tokens)) + 1
        return (some for some in np.split(chosen, cuts) if len(some))

    def observed(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words by place and passage, padded with one that changes nothing, and their lifts by place, state and passage."""
        step = np.arange(self.size[some].max())[:, None]
        words = self.places.take(self.at[some] + step, mode="clip")
        words[step >= self.size[some]] = len(self.lifts) - 1
        return words, np.ascontiguousarray(self.lifts.take(words, axis=0).transpose(0, 2, 1))  # take copies rows faster than indexing


def by_part(block: int, words: np.ndarray, n: np.ndarray, shares: np.ndarray | None, stats: np.ndarray | None, bits: int) -> pa.Table:
    """A block's words as a row for each part of the vocabulary; ``stats`` goes with the first."""
    cuts = np.append(np.searchsorted(words, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)), len(words)).tolist()
    spans = [(p, a, b) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.table({
        "part": pa.array([p for p, *_ in spans], pa.int32()), "block": pa.array([block] * len(spans), pa.int64()),
        "words": pa.array([words[a:b].tobytes() for _, a, b in spans], pa.binary()), "n": pa.array([pack(n[a:b].astype("<u4")) for _, a, b in spans], pa.binary()),
        "shares": pa.array([None if shares is None else pack(shares[a:b].astype("<f2")) for _, a, b in spans], pa.binary()),
        "stats": pa.array([None if k or stats is None else stats.tolist() for k in range(len(spans))], pa.list_(pa.float64()))})


def first_shares(words: np.ndarray, states: int) -> np.ndarray:
    """States that prefer random words, so that training can tell them apart; a word's draw depends on its hash alone."""
    draws = (words[:, None] ^ np.uint64(0x5851F42D4C957F2D)) * (2 * np.arange(states, dtype=np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    weight = np.exp(8 * ((draws >> np.uint64(40)) / float(1 << 24)))
    return weight / weight.sum(axis=1, keepdims=True)


def add_up(rows: pa.Table, states: int) -> pa.Table:
    """Add the counts of one part's words over all blocks and return to each block the sums for its words.

    The part's first row also gets totals: words counted, tokens by state, those of words that
    occur once, and the blocks' own stats.
    """
    words = np.concatenate([np.frombuffer(w.as_buffer(), "<u8") for w in rows["words"]])
    n = np.concatenate([unpack(v.as_buffer(), "<u4") for v in rows["n"]]).astype(np.float64)
    shares = first_shares(words, states) if rows["shares"].null_count == len(rows) else np.concatenate(
        [unpack(s.as_buffer(), "<f2", states).reshape(-1, states) if s.is_valid else np.zeros((len(w.as_buffer()) // 8, states), "<f2") for s, w in zip(rows["shares"], rows["words"])])
    found, place = distinct(words)
    counts = np.bincount(place, n, len(found))
    sums = np.stack([np.bincount(place, n * shares[:, k], len(found)) for k in range(states)], axis=1)
    own = [np.array(s.as_py()) for s in rows["stats"] if s.is_valid]
    stats = np.concatenate([[np.count_nonzero(counts)], sums.sum(axis=0), sums[counts == 1].sum(axis=0), sum(own, np.zeros(states + states**2))])
    sums, counts = (sums / np.maximum(counts, 1)[:, None]).astype("<f2"), counts.astype("<i8")
    ends = np.cumsum([len(w.as_buffer()) // 8 for w in rows["words"]]).tolist()
    spans = [place[a:b] for a, b in zip([0, *ends], ends)]
    return pa.table({"part": rows["part"], "block": rows["block"], "counts": pa.array([pack(counts[s]) for s in spans], pa.binary()),
                     "shares": pa.array([pack(sums[s]) for s in spans], pa.binary()),
                     "stats": pa.array([None if k else stats.tolist() for k in range(len(spans))], pa.list_(pa.float64()))})


def read_block(block: pa.Table, sums: pa.Table, states: int) -> tuple[np.ndarray, ...]:
    """A block's words, their counts in it, the corpus's counts and shares for them, its tokens as words, and its texts' sizes."""
    row = {name: block[name][0] for name in block.column_names}
    sums = sums.sort_by("part")
    counts = np.concatenate([unpack(v.as_buffer(), "<i8") for v in sums["counts"]])
    shares = np.concatenate([unpack(v.as_buffer(), "<f2", states).reshape(-1, states) for v in sums["shares"]])
    return (np.frombuffer(row["words"].as_buffer(), "<u8"), unpack(row["n"].as_buffer(), "<u4"), counts, shares,
            unpack(row["places"].as_buffer(), "<u4").astype(np.int64), unpack(row["sizes"].as_buffer(), "<i8"))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each job when it ends, so that passes do not fill the disks."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def train(stored: DataFrame, states: int = STATES, passes: int = PASSES) -> tuple[Model, DataFrame]:
    """Baum-Welch over all blocks that are not held out: the model, and each block's sums for its words."""
    spark = stored.sparkSession
    size = stored.agg(F.coalesce(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    bits = max(1, int(np.ceil(np.log2(max(1, size[1] / PART_WORDS)))))
    asked = "part int, block long, words binary, n binary, shares binary, stats array<double>"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, held, words, n in zip(*(batch.column(c) for c in ("block", "held_out", "words", "n"))):
                n = unpack(n.as_buffer(), "<u4") * (not held.as_py())
                yield from by_part(block.as_py(), np.frombuffer(words.as_buffer(), "<u8"), n, None, None, bits).to_batches()

    def learn_with(model: Model) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def learn(block: pa.Table, sums: pa.Table) -> pa.Table:
            words, n, counts, shares, places, sizes = read_block(block, sums, states)
            order = by_count(n)
            starts, moves, found = model.expected_counts(model.lifts(counts, shares)[order].astype(np.float32), places, sizes)
            own = np.empty_like(found)
            own[order] = found
            return by_part(block["block"][0].as_py(), words, n, own / own.sum(axis=1, keepdims=True), np.concatenate([starts, moves.ravel()]), bits)

        return learn

    def add(rows: pa.Table) -> pa.Table:
        return add_up(rows, states)

    learned, held_out = stored.where(~F.col("held_out")), stored.where("held_out")
    request = lambda rows: rows.select("block", "held_out", "words", "n").mapInArrow(ask, asked)
    moves = np.full((states, states), 0.02 / max(1, states - 1))
    np.fill_diagonal(moves, 0.98 if states > 1 else 1.0)
    start, rows, old = np.full(states, 1 / states), request(learned), []
    with short_lived_shuffles(spark):
        for k in range(passes + 1):
            if k == passes:
                rows = rows.unionByName(request(held_out))
            with recorded_copies() as made:
                sums = cut_lineage(rows.groupBy("part").applyInArrow(add, "part int, block long, counts binary, shares binary, stats array<double>"), "word-sums")
            remove_copies(spark, old)
            old = made
            stats = np.zeros(1 + 3 * states + states**2)
            for at, total in sums.select(F.posexplode("stats")).groupBy("pos").agg(F.sum("col")).collect():  # a row for each total
                stats[at] = total
            distinct, totals, rare, starts, moved = np.split(stats, np.cumsum([1, states, states, states]))
            if k:
                start, moves = starts + 1, moved.reshape(states, states) + 1
            model = Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), totals, rare, int(size[0]), int(distinct[0]), PASSAGE)
            rows = learned.select("block", "sizes", "places", "words", "n").groupBy("block").cogroup(sums.drop("stats").groupBy("block")).applyInArrow(learn_with(model), asked)
    return model, sums


def score_texts(docs: DataFrame, held_out: str, key: str = "doc_id", text: str = "text", states: int = STATES, passes: int = PASSES) -> DataFrame:
    """Learn from the rows where ``held_out`` is false or null and score all: log10 probabilities of whole texts.

    ``base_score`` is that of single word counts, ``score`` the model's. A null text is empty and
    consists of the end token alone. Every row is learned from and scored by itself, repeated
    rows and keys included.
    """
    ship_package(docs.sparkSession)
    stored = store_blocks(docs, key, text, held_out)
    model, sums = train(stored, states, passes)

    def score(block: pa.Table, sums: pa.Table) -> pa.Table:
        _, n, counts, shares, places, sizes = read_block(block, sums, states)
        order = by_count(n)
        counts, lifts = counts[order], model.lifts(counts, shares)[order]
        first = np.cumsum(sizes) - sizes
        base = np.add.reduceat((np.log10(counts + 0.5) - np.log10(model.tokens + 0.5 * (model.distinct + 1)))[places], first)
        return pa.table({"doc_id": block["ids"].combine_chunks().flatten(), "held_out": pa.array(np.full(len(sizes), block["held_out"][0].as_py())), "n_tokens": sizes,
                         "n_known": np.add.reduceat((counts > 0).astype(np.int64)[places], first), "train_tokens": np.full(len(sizes), model.tokens),
                         "base_score": base, "score": base + model.log_lifts(lifts, places, sizes)})

    return stored.drop("n_tokens", "n_words").groupBy("block").cogroup(sums.drop("stats").groupBy("block")).applyInArrow(
        score, f"doc_id {docs.schema[key].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_likelihood_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model learned from four folds of five; ``held_out`` marks the fifth."""
    docs = table(spark, root, "documents").select("doc_id", "text").withColumn("held_out", fold("doc_id", 5) == 1)
    return score_texts(docs, "held_out")
