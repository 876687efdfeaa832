"""Score texts with a hierarchical Pitman-Yor language model, next to a unigram baseline.

Each word has a restaurant that serves the words after it. A table opened there sends a
customer to the top restaurant, which all contexts share and which serves the words of the
corpus. A word's first customer is sent on from there to
restaurants that spell it byte by byte, each byte in the context of the five before
it; a table opened there sends a customer to the restaurant of the context without
its first byte, which contexts share. What these restaurants spell beyond the known words is
the probability of an unknown one; as in the baseline, all unknown words are one token.
Gibbs sweeps seat all customers anew, given the tables of the sweep before, and the
predictive probabilities of several seatings are averaged.

Texts are dealt into blocks by a hash. A block counts its words and pairs of words once and gets
back their corpus counts and probabilities, so that neither has to fit one machine. Words and
pairs travel as sorted 64-bit hashes, packed by ranges of these, and what the corpus says of
them returns in the same order. The draws that seat a pair are hashed from it, so all blocks
that meet it see the same tables. Tables that no later step reads are deleted on the way.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfmark.llm.tables import brief_shuffles, written
from shelfmark.sources.files import delete_folder

END = b"\n"
ORDER = 6
DISCOUNT, STRENGTH = 0.5, 1.0
WORD_DISCOUNT = 0.7
SWEEPS = 2
BLOCK_BYTES = 8_000_000
BATCH = 50_000


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each word, and the blank after it, with the five bytes before, as a number; and whose byte it is.

    What precedes a word counts as end marks. The lowest byte of a number comes last.
    """
    before = END * (ORDER - 1)
    text = np.frombuffer(b"".join(before + w + b" " for w in words), np.uint8).astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + ORDER
    owner = np.repeat(np.arange(len(words)), sizes)
    inside = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[owner] >= ORDER - 1
    sequences = text.copy()
    for k in range(1, ORDER):
        sequences[k:] |= text[:-k] << (8 * k)
    return sequences[inside], owner[inside]


def seat(customers: np.ndarray, chances: np.ndarray, room: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish after all customers of its restaurant ``room`` sat down.

    ``chances`` is the dish's probability in the parent restaurant. Customers come in
    random order, each time a tenth more than have come; a group sees the tables of those before it.
    """
    tables, seated = np.zeros_like(customers), np.zeros_like(customers)
    early, most = rng.random(len(customers)), max(2, int(customers.max(initial=1)))
    for part in np.geomspace(1 / most, 1, 2 + math.ceil(math.log(most) / math.log(1.1))):
        come = np.minimum(customers, np.floor(customers * part + early).astype(np.int64)) if part < 1 else customers
        here = np.nonzero(come > seated)[0]
        new = (STRENGTH + DISCOUNT * np.bincount(room, tables)[room[here]]) * chances[here]
        first = (seated[here] == 0).astype(np.int64)  # always opens a table
        old = np.maximum(seated[here], 1) - DISCOUNT * np.maximum(tables[here], 1)
        tables[here] += first + rng.binomial(come[here] - seated[here] - first, new / (new + old))
        seated = come
    return tables


def predict(sequences: np.ndarray, counts: np.ndarray, root: np.ndarray, warm_up: int = 10, samples: int = 10, seed: int = 1) -> np.ndarray:
    """The averaged probability of the last byte of each distinct sequence after those before it.

    ``counts`` are the occurrences to learn from; ``root`` holds the probability of each byte without context.
    """
    rng, levels = np.random.default_rng(seed), []
    codes, customers, up = sequences, counts, None
    for k in range(ORDER - 1, 0, -1):
        _, room = np.unique(codes >> 8, return_inverse=True)
        shorter, parent = np.unique(codes & ((1 << 8 * k) - 1), return_inverse=True)
        levels.append([customers, np.minimum(customers, 1), room, parent])
        codes, customers = shorter, np.bincount(parent, np.minimum(customers, 1)).astype(np.int64)
    base, total = root[codes & 255], 0.0
    for sweep in range(warm_up + samples):
        p, chances = base, []
        for seated, tables, room, parent in reversed(levels):
            all_tables, everyone = np.bincount(room, tables)[room], np.bincount(room, seated)[room]
            chances.append(p[parent])
            p = (seated - DISCOUNT * tables + (STRENGTH + DISCOUNT * all_tables) * p[parent]) / (STRENGTH + everyone)
        if sweep >= warm_up:
            total = total + p
        for level, chance in zip(levels, reversed(chances)):
            if level is not levels[0]:
                level[0] = arriving
            level[1] = seat(level[0], chance, level[2], rng)
            arriving = np.bincount(level[3], level[1]).astype(np.int64)
    return total / samples


def packed(numbers: np.ndarray) -> bytes:
    """The numbers compressed, the lowest bytes of all first, after how many bytes they take."""
    raw = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpacked_size(part: bytes) -> int:
    """How many bytes packed numbers take."""
    return int.from_bytes(part[:8], "little")


def unpacked(parts: pd.Series | list[bytes], kind: type) -> np.ndarray:
    """The numbers of all ``parts`` in a row."""
    size = np.dtype(kind).itemsize
    raw = (np.frombuffer(pa.decompress(p[8:], unpacked_size(p), "zstd", asbytes=True), np.uint8) for p in parts)
    return np.concatenate([np.zeros(0, kind), *(r.reshape(size, -1).T.copy().view(kind).ravel() for r in raw)])


def word_probabilities(words: DataFrame, folder: str) -> DataFrame:
    """For each bucket of ``words`` their ``id``, ``times`` and ``spelling``, the log10 probability that the spelling restaurants give the word.

    They learn from the words met at least once, whose probabilities sum to ``known``.
    What the words are spelled with is kept in the new ``folder``.
    """

    def spell(part: pd.DataFrame) -> pd.DataFrame:
        listed, met, counts = part["words"].iloc[0], unpacked(part["times"], np.int64) > 0, []
        for i in range(0, len(listed), BATCH):
            sequences, owner = spelled(list(listed[i : i + BATCH]))
            found, which = np.unique(sequences, return_inverse=True)
            counts.append(pd.DataFrame({"sequence": found, "times": np.bincount(which, met[i:][owner]).astype(np.int64)}))
        return pd.concat(counts).groupby("sequence", as_index=False).sum().assign(bucket=part["bucket"].iloc[0])

    sequences = written(words.select("bucket", "words", "times").groupBy("bucket").applyInPandas(spell, "bucket long, sequence long, times long"), folder)
    totals = sequences.groupBy("sequence").agg(F.sum("times").alias("times"))
    last, before = F.col("sequence").bitwiseAND(F.lit(255)), F.shiftright("sequence", 8).bitwiseAND(F.lit(255))
    contexts = totals.where("times > 0").groupBy(last.alias("byte")).agg(F.count_distinct(before).alias("n")).collect()  # at most 256 rows
    arriving = np.bincount([r.byte for r in contexts], [r.n for r in contexts], 256) if contexts else np.zeros(256)
    dishes = np.minimum(arriving, 1)
    root = (arriving - DISCOUNT * dishes + (STRENGTH + DISCOUNT * dishes.sum()) / 256) / (STRENGTH + arriving.sum())

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("sequence")
        return group.assign(value=np.log10(predict(group["sequence"].to_numpy(), group["times"].to_numpy(), root)))[["sequence", "value"]]

    model = totals.withColumn("before", before).groupBy("before").applyInPandas(learn, "sequence long, value double")

    def value(part: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        told, listed, sums = told.sort_values("sequence"), part["words"].iloc[0], []
        for i in range(0, len(listed), BATCH):
            sequences, owner = spelled(list(listed[i : i + BATCH]))
            sums.append(np.bincount(owner, told["value"].to_numpy()[np.searchsorted(told["sequence"].to_numpy(), sequences)]))
        spelling = np.concatenate(sums)
        known = (10**spelling)[unpacked(part["times"], np.int64) > 0].sum()
        return part[["bucket", "id", "times"]].assign(spelling=[packed(spelling)], known=known)

    answers = sequences.select("bucket", "sequence").join(model, "sequence")
    return words.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInPandas(value, "bucket long, id binary, times binary, spelling binary, known double")


def word_ids(words: list[bytes] | pd.Series) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(np.array([*map(bytes, words), None], object)[:-1], categorize=False).view(np.int64)


def tokenized(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The tokens of all texts in a row as places in a vocabulary, how many each text has, and the vocabulary.

    Each text ends with the end mark, which stands first in the vocabulary.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
    words, owner = parts.flatten(), pc.list_parent_indices(parts)
    real = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(real).dictionary_encode()
    sizes = np.bincount(owner.filter(real).to_numpy(), minlength=len(texts)) + 1
    inside = np.ones(sizes.sum(), bool)
    inside[np.cumsum(sizes) - 1] = False
    tokens = np.zeros(len(inside), np.uint32)
    tokens[inside] = coded.indices.to_numpy().view(np.uint32) + 1
    return tokens, sizes, pa.concat_arrays([pa.array([END], pa.binary()), coded.dictionary.cast(pa.binary())])


def pairs(tokens: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word before each token, the sorted hashes of the distinct pairs, and which of them each token ends.

    ``tokens`` are texts in a row, each with its end mark, whose number is 0; before a text stands an end mark too.
    """
    before = np.concatenate([np.zeros(1, tokens.dtype), tokens[:-1]])
    ids = ids.view(np.uint64)
    return before, *np.unique(ids[before] * np.uint64(0x9E3779B97F4A7C15) + ids[tokens], return_inverse=True)


def usual_tables(customers: np.ndarray | float) -> np.ndarray | float:
    """How many tables the customers of a restaurant of words open on average under the prior."""
    scale = math.gamma(STRENGTH + 1) / math.gamma(STRENGTH + WORD_DISCOUNT)
    return (scale * (customers + STRENGTH + (WORD_DISCOUNT - 1) / 2) ** WORD_DISCOUNT - STRENGTH) / WORD_DISCOUNT


def draw_tables(customers: np.ndarray, others: np.ndarray | float, chances: np.ndarray, tickets: np.ndarray) -> np.ndarray:
    """Tables of each dish after its ``customers`` sat down in a restaurant that has ``others`` tables.

    ``chances`` is the dish's probability in the parent restaurant. Customers come one by one, and
    from the twentieth on in groups of a tenth. Equal unsigned ``tickets`` draw alike.
    """
    new = (STRENGTH + WORD_DISCOUNT * others) * chances
    tables, seated = np.minimum(customers, 1), 1
    here = np.nonzero(customers > 1)[0]
    while len(here):
        most = max(seated + 1, seated * 11 // 10)
        come = np.minimum(customers[here], most) - seated
        opened = come * new[here] / (new[here] + seated - WORD_DISCOUNT * tables[here])
        mixed = (tickets[here] ^ np.uint64(seated)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        tables[here] += np.floor(opened + (mixed >> np.uint64(11)) / 2.0**53).astype(np.int64)
        seated, here = most, here[customers[here] > most]
    return tables


def ranges(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that sorted hashes fall into, and where each bucket starts."""
    return np.unique((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), return_index=True)


def word_totals(asked: pd.DataFrame) -> pd.DataFrame:
    """The words of a bucket in the order of their hashes, with their corpus counts, how many are known, and their sum."""
    ids, where, which = np.unique(unpacked(asked["id"], np.uint64), return_index=True, return_inverse=True)
    times = np.bincount(which, unpacked(asked["times"], np.int64), len(ids)).astype(np.int64)
    words = pa.concat_arrays([pa.array(w, pa.binary()) for w in asked["words"]]).take(pa.array(where)).to_pylist()
    return pd.DataFrame({"bucket": asked["bucket"].iloc[:1], "words": [words], "id": [packed(ids)], "times": [packed(times)], "n": times.sum(), "v": (times > 0).sum()})


def pair_totals(requests: pd.DataFrame) -> pd.DataFrame:
    """The corpus count of each pair that blocks ask for, doubled, plus one in the first block that learns from it."""
    met = unpacked(requests["met"], np.uint32)
    found, which = np.unique(unpacked(requests["pairs"], np.uint64), return_inverse=True)
    totals = 2 * np.bincount(which, met, len(found)).astype(np.uint64)[which]
    taught = np.nonzero(met)[0]
    totals[taught[np.unique(which[taught], return_index=True)[1]]] += np.uint64(1)
    ends = np.cumsum([unpacked_size(p) // 8 for p in requests["pairs"]])
    return requests[["block", "bucket"]].assign(totals=[packed(t) for t in np.split(totals, ends[:-1])])


def word_answers(requests: pd.DataFrame, vocabulary: pd.DataFrame) -> pd.DataFrame:
    """What the vocabulary says of the words that blocks ask for, in their order."""
    known = unpacked(vocabulary["id"], np.uint64)
    places = [np.searchsorted(known, unpacked([ids], np.uint64)) for ids in requests["id"]]
    told = {c: unpacked(vocabulary[c], kind_of(c)) for c in vocabulary.columns if c not in ("id", "bucket")}
    return requests[["block", "bucket"]].assign(**{c: [packed(x[at]) for at in places] for c, x in told.items()})


def add_tables(vocabulary: pd.DataFrame, seated: pd.DataFrame, sweep: int) -> pd.DataFrame:
    """The vocabulary with the tables opened in each word's restaurant and those the word sent on, over all blocks."""
    known = unpacked(vocabulary["id"], np.uint64)
    at = np.searchsorted(known, unpacked(seated["id"], np.uint64))
    opened, sent = (np.bincount(at, unpacked(seated[c], np.int64), len(known)).astype(np.int64) for c in ("opened", "sent"))
    return vocabulary.assign(**{f"opened{sweep}": [packed(opened)], f"sent{sweep}": [packed(sent)], "customers": float(sent.sum())})


def kind_of(column: str) -> type:
    """The type of the numbers in a column of the vocabulary."""
    return np.float64 if column == "spelling" else np.int64


class Top:
    """The top restaurant after a sweep, whose parent gives unknown words what it spells beyond the known ones."""

    def __init__(self, sweep: int, known: float, others: float, customers: float):
        self.sweep, self.known, self.others, self.customers, self.all_tables = sweep, known, others, customers, 0.0

    def tables(self, words: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The tables of each word, and its probability in the parent restaurant."""
        chances = np.where(words["times"] > 0, 10 ** words["spelling"], 1 - self.known)
        return draw_tables(words[f"sent{self.sweep}"], self.others, chances, words["id"].view(np.uint64) + np.uint64(self.sweep)), chances

    def alone(self, words: dict[str, np.ndarray]) -> np.ndarray:
        """The probability of each word without context."""
        tables, chances = self.tables(words)
        fresh = (STRENGTH + WORD_DISCOUNT * self.all_tables) * chances
        return (words[f"sent{self.sweep}"] - WORD_DISCOUNT * tables + fresh) / (STRENGTH + self.customers)


class Block:
    """A block's tokens, its distinct words with what the corpus says of them, and its distinct pairs of words."""

    def __init__(self, own: pd.DataFrame, told: pd.DataFrame, tops: list[Top]):
        self.texts, self.asked = own[own["tokens"].notna()], own[own["id"].notna()].sort_values("bucket")
        self.at = unpacked(self.asked["at"], np.uint32)
        of_pairs = told["totals"].notna()
        answers = told[~of_pairs].sort_values("bucket")
        self.words = {c: self.placed(answers[c], kind_of(c)) for c in told.columns if c not in ("block", "bucket", "totals")}
        self.words["id"] = self.placed(self.asked["id"], np.int64)
        self.alone = [top.alone(self.words) for top in tops]
        self.tokens, self.times = unpacked(self.texts["tokens"], np.uint32), self.words["times"]
        before, self.found, self.which = pairs(self.tokens, self.words["id"])
        totals = unpacked(told[of_pairs].sort_values("bucket")["totals"], np.uint64).astype(np.int64)
        self.customers, self.own = totals >> 1, totals & 1
        self.before, self.word = np.zeros((2, len(self.found)), np.int64)
        self.before[self.which], self.word[self.which] = before, self.tokens

    def placed(self, parts: pd.Series, kind: type) -> np.ndarray:
        """Numbers that came in the order of the words' hashes, in the order of the block's vocabulary."""
        numbers = np.empty(len(self.at), kind)
        numbers[self.at] = unpacked(parts, kind)
        return numbers

    def returned(self, numbers: np.ndarray) -> list[bytes]:
        """A number for each word of the vocabulary, packed in the order of the words' hashes."""
        ends = np.cumsum([unpacked_size(ids) // 8 for ids in self.asked["id"]])
        return [*map(packed, np.split(numbers[self.at].astype(np.int64), ends[:-1]))]

    def tables(self, sweep: int, n: int) -> np.ndarray:
        """The tables of each pair in a sweep; the first one starts from what ``n`` tokens suggest."""
        if sweep == 1:
            others, chances = usual_tables(self.times), self.times / max(n, 1)
        else:
            others, chances = self.words[f"opened{sweep - 1}"], self.alone[sweep - 2]
        return draw_tables(self.customers, others[self.before], chances[self.word], self.found + np.uint64(sweep))

    def chances(self, sweep: int, n: int) -> np.ndarray:
        """The probability of each pair's second word after its first, as a sweep left the tables."""
        opened, alone = self.words[f"opened{sweep}"], self.alone[sweep - 1]
        fresh = (STRENGTH + WORD_DISCOUNT * opened[self.before]) * alone[self.word]
        return (self.customers - WORD_DISCOUNT * self.tables(sweep, n) + fresh) / (STRENGTH + self.times[self.before])


def score_texts(docs: DataFrame, learn: str, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``perplexity`` of every row.

    The boolean column ``learn`` marks the rows to learn from. Tokens are the
    words and one end mark per text. ``score`` is the log10 probability under the
    model and ``base_score`` that under smoothed unigram counts. Counts are kept in the
    new ``folder``. Null texts are empty; null or repeated keys keep their rows;
    no rows give no rows.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64(key, text), F.lit(blocks))
    rows = docs.select(block.alias("block"), F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(learn), F.lit(False)).alias("learn"))

    kind = rows.schema["key"].dataType.simpleString()
    shape = f"part string, block long, key {kind}, tokens binary, bucket long, id binary, at binary, words array<binary>, times binary, pairs binary, met binary"
    layout = to_arrow_schema(spark.createDataFrame([], shape).schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        tokens, sizes, words = tokenized(block["text"])
        taught = np.repeat(block["learn"].to_numpy(), sizes)
        ids = np.concatenate([word_ids(words[i : i + BATCH].to_pylist()) for i in range(0, len(words), BATCH)])
        _, found, which = pairs(tokens, ids)
        met, times = np.bincount(which, taught).astype(np.uint32), np.bincount(tokens, taught, len(words)).astype(np.int64)
        at = np.argsort(ids.view(np.uint64)).astype(np.uint32)
        split = lambda numbers, starts: pa.array([*map(packed, np.split(numbers, starts[1:]))], pa.binary())
        (buckets, starts), (pair_buckets, pair_starts) = (ranges(x, blocks) for x in (ids.view(np.uint64)[at], found))
        listed = pa.ListArray.from_arrays(pa.array([*starts, len(at)], pa.int32()), words.take(pa.array(at)))
        of_words = {"bucket": buckets.astype(np.int64), "id": split(ids[at], starts)}
        for name, part in (
            ("texts", {"key": block["key"], "tokens": split(tokens, np.cumsum(sizes) - sizes)}),
            ("texts", {**of_words, "at": split(at, starts)}),
            ("words", {**of_words, "words": listed, "times": split(times[at], starts)}),
            ("pairs", {"bucket": pair_buckets.astype(np.int64), "pairs": split(found, pair_starts), "met": split(met, pair_starts)}),
        ):
            size = len(next(iter(part.values())))
            part |= {"part": pa.array([name] * size), "block": np.full(size, block["block"][0].as_py())}
            whole = pa.table({f.name: part[f.name] if f.name in part else pa.nulls(size, f.type) for f in layout})
            yield from whole.cast(layout).to_batches(BATCH)

    place = lambda name: os.path.join(folder, name)
    with brief_shuffles(spark):
        rows.groupBy("block").applyInArrow(count, shape).write.partitionBy("part").parquet(place("counts"))
    counts = spark.read.schema(shape).parquet(place("counts"))
    own = counts.where("part = 'texts'").select("block", "key", "tokens", "bucket", "id", "at")
    of_pairs = counts.where("part = 'pairs'").select("block", "bucket", "pairs", "met").groupBy("bucket")
    totals = written(of_pairs.applyInPandas(pair_totals, "block long, bucket long, totals binary"), place("pairs"))
    delete_folder(spark, place("counts/part=pairs"))
    of_words = counts.where("part = 'words'").select("bucket", "words", "id", "times").groupBy("bucket")
    words = written(of_words.applyInPandas(word_totals, "bucket long, words array<binary>, id binary, times binary, n long, v long"), place("words"))
    delete_folder(spark, place("counts/part=words"))
    n, v = words.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n", "v")]).first()
    vocabulary = written(word_probabilities(words.drop("n", "v"), place("sequences")), place("words0"))
    for done in ("words", "sequences"):
        delete_folder(spark, place(done))
    summed = lambda rows, column: rows.agg(F.coalesce(F.sum(column), F.lit(0.0))).first()[0]
    known, tops = summed(vocabulary, "known"), []
    vocabulary = vocabulary.drop("known")

    def told(vocabulary: DataFrame) -> DataFrame:
        """What each block gets back: the vocabulary's columns for its words, and the counts of its pairs."""
        shape = ", ".join(["block long, bucket long", *(f"{c} binary" for c in vocabulary.columns if c not in ("bucket", "id"))])
        requests = own.where("id IS NOT NULL").select("block", "bucket", "id").groupBy("bucket")
        return requests.cogroup(vocabulary.groupBy("bucket")).applyInPandas(word_answers, shape).unionByName(totals, allowMissingColumns=True)

    for sweep in range(1, SWEEPS + 1):

        def seat_pairs(own: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
            block = Block(own, told, tops)
            tables, size = block.tables(sweep, n) * block.own, len(block.times)
            sums = {"opened": np.bincount(block.before, tables, size), "sent": np.bincount(block.word, tables, size)}
            return block.asked[["bucket", "id"]].assign(**{c: block.returned(x) for c, x in sums.items()})

        add = lambda vocabulary, seated: add_tables(vocabulary, seated, sweep)
        seated = own.groupBy("block").cogroup(told(vocabulary).groupBy("block")).applyInPandas(seat_pairs, "bucket long, id binary, opened binary, sent binary")
        shape = ", ".join(["bucket long", *(f"{c} binary" for c in [*vocabulary.columns[1:], f"opened{sweep}", f"sent{sweep}"]), "customers double"])
        placed = written(vocabulary.groupBy("bucket").cogroup(seated.groupBy("bucket")).applyInPandas(add, shape), place(f"words{sweep}"))
        delete_folder(spark, place(f"words{sweep - 1}"))
        vocabulary, customers = placed.drop("customers"), summed(placed, "customers")
        top = Top(sweep, known, tops[-1].all_tables if tops else usual_tables(customers), customers)

        def top_tables(part: pd.DataFrame) -> pd.DataFrame:
            words = {c: unpacked(part[c], kind_of(c)) for c in part.columns if c != "bucket"}
            return pd.DataFrame({"tables": [float(top.tables(words)[0].sum())]})

        top.all_tables = summed(vocabulary.groupBy("bucket").applyInPandas(top_tables, "tables double"), "tables")
        tops.append(top)

    def score(own: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        block = Block(own, told, tops)
        base = np.log10(block.times + 0.1) - math.log10(n + 0.1 * (v + 1))
        model = np.log10(sum(block.chances(sweep, n) for sweep in range(1, SWEEPS + 1)) / SWEEPS)
        sizes = block.texts["tokens"].map(unpacked_size).to_numpy() // 4
        each = ((block.times > 0).astype(np.int64)[block.tokens], base[block.tokens], model[block.which])
        sums = [np.add.reduceat(x, np.cumsum(sizes) - sizes) for x in each]
        return pd.DataFrame({"n_tokens": sizes, "n_known": sums[0], "base_score": sums[1], "score": sums[2], "key": block.texts["key"].to_numpy()})

    scored = own.groupBy("block").cogroup(told(vocabulary).groupBy("block")).applyInPandas(
        score, f"n_tokens long, n_known long, base_score double, score double, key {kind}"
    )
    return scored.select(
        F.col("key").alias(key), "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
