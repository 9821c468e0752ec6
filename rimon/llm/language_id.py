"""Language identification by character language models with interpolated Kneser-Ney smoothing.

Spark counts the character n-grams of all training texts by language.  The
model keeps, for each order, the sorted codes of all n-grams, each beside the
languages that have it.  These tables stay in the folder that all executors share,
where each Python worker loads them; they never pass through Spark's driver.  A text gets the language whose model needs the fewest nats per
character, and is rejected if even that one needs far more than it did in
training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rimon.llm.storage import stored
from rimon.session import fresh_dir

#: An n-gram's characters fill 16 bits each of one 64-bit code, the last one lowest.
ORDER = 4
_BITS = 16
_SPACE = 32
#: Characters that are counted or scored at once.
_CHUNK = 2_000_000


def _folding() -> np.ndarray:
    """For each code point up to U+FFFF: its lower-case letter, or a space if it is no letter."""
    table = np.full(1 << _BITS, _SPACE, np.uint16)
    for code in range(1 << _BITS):
        char = chr(code)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[code] = low if low < 1 << _BITS else code
    return table


_FOLD: list[np.ndarray] = []


def letters_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Folded characters of all texts in a row, and each text's length there.

    Runs of characters that are no letters become one space, and each text ends with one.  Letters beyond
    U+FFFF count as U+FFFF.
    """
    if not _FOLD:
        _FOLD.append(_folding())
    joined = " ".join(texts) + " "
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts])
    chars = _FOLD[0][np.minimum(points, 0xFFFF)]
    high = np.flatnonzero(points > 0xFFFF)
    if len(high):
        chars[high] = [0xFFFF if chr(p).isalpha() else _SPACE for p in points[high]]
    space = chars == _SPACE
    keep = ~space
    keep[1:] |= ~space[:-1]
    before = np.concatenate([[0], np.cumsum(keep)])
    return chars[keep], np.diff(before[np.concatenate([[0], ends])])


def ngrams_of(chars: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The code of the n-gram that ends at each character; every text, of ``sizes`` characters, begins after spaces."""
    codes = wide = chars.astype(np.uint64)
    starts = np.cumsum(sizes) - sizes
    for k in range(1, ORDER):
        shifted = np.concatenate([np.full(min(k, len(wide)), _SPACE, np.uint64), wide[:max(0, len(wide) - k)]])
        for j in range(k):
            shifted[starts[sizes > j] + j] = _SPACE
        codes = codes | shifted << np.uint64(_BITS * k)
    return codes


def count_ngrams(training: DataFrame) -> DataFrame:
    """``(lang, gram, n)`` over every text of ``training``, which has ``lang`` and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                for part, _ in _parts(texts):
                    grams, n = np.unique(ngrams_of(*letters_of(part)), return_counts=True)
                    old, old_n = totals.get(lang, (grams[:0], n[:0]))
                    merged, at = np.unique(np.concatenate([old, grams]), return_inverse=True)
                    totals[lang] = merged, np.bincount(at, np.concatenate([old_n, n])).astype(np.int64)
        for lang, (grams, n) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(n)],
                                             names=["lang", "gram", "n"])

    texts = training.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    return texts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _parts(texts: list[str]) -> Iterator[tuple[list[str], list[int]]]:
    """``texts`` in runs of at most about ``_CHUNK`` characters, longer texts in pieces, each with its text's number."""
    part, owners, size = [], [], 0
    for number, text in enumerate(texts):
        for start in range(0, max(len(text), 1), _CHUNK):
            piece = text[start:start + _CHUNK]
            if part and size + len(piece) > _CHUNK:
                yield part, owners
                part, owners, size = [], [], 0
            part.append(piece)
            owners.append(number)
            size += len(piece)
    if part:
        yield part, owners


class Sparse:
    """A number for some pairs of a sorted code and a language."""

    def __init__(self, rows: pa.Table) -> None:
        """``rows`` has ``(code, lang, value)`` in the order of the codes, with languages as numbers."""
        codes = rows.column(0).to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        self.codes, self.starts = codes[starts], np.append(starts, len(codes))
        self.langs, self.values = rows.column(1).to_numpy(), rows.column(2).to_numpy()

    def fill(self, table: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """``table`` with what is known about each code of ``wanted``, a row for each and a column for each language."""
        at = np.minimum(np.searchsorted(self.codes, wanted), len(self.codes) - 1)
        rows = np.flatnonzero(self.codes[at] == wanted)
        first, sizes = self.starts[at[rows]], self.starts[at[rows] + 1] - self.starts[at[rows]]
        places = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        table[np.repeat(rows, sizes), self.langs[places]] = self.values[places]
        return table


def _read(folder: str) -> pa.Table:
    """The rows of a Parquet folder in the order in which Spark sorted them."""
    files, path = FileSystem.from_uri(folder)
    names = sorted(info.path for info in files.get_file_info(FileSelector(path)) if info.path.endswith(".parquet"))
    return pa.concat_tables(pq.read_table(name, filesystem=files) for name in names).combine_chunks()


#: The tables of the model that this process used last, by its folder.
_LOADED: dict[str, list[tuple[Sparse, Sparse]]] = {}


class LanguageModel:
    """Kneser-Ney models of all languages, which hold every n-gram that was seen in training.

    An object holds only a few numbers for each language and the folder of the tables.
    """

    def __init__(self, langs: list[str], folder: str) -> None:
        self.langs, self.folder = langs, folder
        #: Nats per character in training, by language.
        self.mean = self.spread = np.zeros(len(langs))

    @property
    def levels(self) -> list[tuple[Sparse, Sparse]]:
        """From single characters up, each n-gram's own share and what each context leaves to the order below."""
        if self.folder not in _LOADED:
            _LOADED.clear()
            _LOADED[self.folder] = [(Sparse(_read(f"{self.folder}/share-{order}")), Sparse(_read(f"{self.folder}/rest-{order}")))
                                    for order in range(1, ORDER + 1)]
        return _LOADED[self.folder]

    @property
    def grams(self) -> np.ndarray:
        """The sorted codes of all n-grams of the highest order."""
        return self.levels[-1][0].codes

    def probability(self, grams: np.ndarray) -> np.ndarray:
        """Probability of each n-gram's last character after the others, by language."""
        shape = len(grams), len(self.langs)
        # One more letter than the known ones stands for all others.
        p = np.full(shape, 1 / (len(self.levels[0][0].codes) + 1))
        for order, (share, rest) in enumerate(self.levels, 1):
            own = grams & np.uint64((1 << _BITS * order) - 1)
            p *= rest.fill(np.ones(shape), own >> np.uint64(_BITS))
            p += share.fill(np.zeros(shape), own)
        return p

    def costs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats by text and language, and each text's number of characters."""
        nats, lengths = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts), np.int64)
        for part, owners in _parts(texts):
            chars, sizes = letters_of(part)
            # Found by hashing, as sorting all n-grams would take most of the time.
            grams = pa.array(ngrams_of(chars, sizes)).dictionary_encode()
            at, owner = grams.indices.to_numpy(), np.repeat(np.array(owners), sizes)
            by_lang = np.ascontiguousarray(-np.log(self.probability(grams.dictionary.to_numpy())).T)
            nats += np.stack([np.bincount(owner, cost[at], len(texts)) for cost in by_lang], 1)
            lengths += np.bincount(owner, minlength=len(texts))
        return nats, lengths


def train_language_model(training: DataFrame) -> LanguageModel | None:
    """A model of every language in ``training``; None if there is no text to learn from.

    Every n-gram of every text counts and is kept, so a language's model doesn't
    depend on how much text other languages have.  Spark does the sums and writes the
    tables below ``spark.checkpoint.dir``, which pyarrow must be able to open.  In each Python worker they
    take about six bytes for each pair of language and n-gram, and sixteen for each n-gram.
    """
    named = stored(count_ngrams(training), "ngrams")
    langs = sorted(row.lang for row in named.select("lang").distinct().collect())
    if not langs:
        return None
    number = (F.array_position(F.lit(langs), F.col("lang")) - 1).cast("smallint")
    seen = counts = stored(named.select(number.alias("lang"), "gram", "n"), "ngrams")
    model = LanguageModel(langs, fresh_dir(training.sparkSession, "language-model"))
    for order in range(ORDER, 0, -1):
        _write_level(counts, model.folder, order)
        if order > 1:
            # A lower order counts in how many contexts an n-gram was seen, not how often.
            lower = F.col("gram").bitwiseAND(F.lit((1 << _BITS * (order - 1)) - 1))
            counts = stored(counts.groupBy("lang", lower.alias("gram")).agg(F.count("n").alias("n")), "ngrams")
    model.mean, model.spread = _training_costs(seen, model)
    return model


def _write_level(counts: DataFrame, folder: str, order: int) -> None:
    """Write the shares of the n-grams in ``(lang, gram, n)``, and what their contexts leave to the order below."""
    few = counts.groupBy("lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))
    part = F.col("once") / F.greatest(F.col("once") + 2 * F.col("twice"), F.lit(1))
    discount = few.select("lang", F.greatest(F.least(part, F.lit(0.9)), F.lit(0.1)).alias("discount"))
    placed = counts.withColumn("context", F.shiftrightunsigned("gram", _BITS))
    # One row for each language.
    contexts = (placed.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.count("n").alias("kinds"))
                      .join(F.broadcast(discount), "lang"))
    share = (F.col("n") - F.col("discount")) / F.col("total")
    rest = F.col("discount") * F.col("kinds") / F.col("total")

    def write(rows: DataFrame, code: str, value: Column, name: str) -> None:
        # Codes are unsigned: those that Spark takes for negative are the largest.
        (rows.select(F.col(code).alias("code"), "lang", value.cast("float").alias("value"))
             .orderBy(F.col("code") < 0, "code", "lang").write.parquet(f"{folder}/{name}-{order}"))

    write(placed.join(contexts, ["lang", "context"]), "gram", share, "share")
    write(contexts, "context", rest, "rest")


def _training_costs(counts: DataFrame, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of the nats per character over all training texts, by language."""

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, grams, n = (column.to_numpy() for column in batch.columns)
            nats = -np.log(model.probability(grams.view(np.uint64))[np.arange(len(lang)), lang])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(nats)], names=["lang", "n", "nats"])

    sums = (counts.select("lang", "gram", "n").mapInArrow(cost, "lang short, n long, nats double").groupBy("lang")
                  .agg(F.sum("n"), F.sum(F.col("n") * F.col("nats")), F.sum(F.col("n") * F.col("nats") ** 2)).orderBy("lang").collect())
    n, total, squares = np.array([row[1:] for row in sums], np.float64).T
    return total / n, np.sqrt(np.maximum(squares / n - (total / n) ** 2, 0))


def identify_language(docs: DataFrame, model: LanguageModel | None, tolerance: float = 1.0) -> DataFrame:
    """The columns of ``docs`` and ``language``: ``(lang, score, rejected)``.

    ``score`` is the chosen language's share of belief.  A text is ``rejected``
    if it costs more per character than the language's training texts did on
    average, by ``tolerance`` times their spread and, as short texts vary more,
    six standard errors.  Null texts and texts without letters get ``und``, score
    0 and are rejected; so does every text if there is no model.  Ties go to the
    first language by name.  An input column named ``language`` is replaced.
    """
    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
                         T.StructField("rejected", T.BooleanType())])
    table = docs.withColumn("language", F.lit(None).cast(kind))
    text_at, out_at = table.columns.index("text"), table.columns.index("language")

    def judge(texts: list[str]) -> list[tuple[str, float, bool]]:
        nats, sizes = model.costs(texts)
        cost = nats / sizes[:, None]
        best = cost.argmin(1)
        least = cost[np.arange(len(best)), best]
        # Neighbouring characters share most of their n-grams, so they count as less than one observation each.
        belief = 1 / np.exp(np.maximum((least[:, None] - cost) * np.minimum(sizes, 200)[:, None] / 2, -60)).sum(1)
        limit = model.mean[best] + model.spread[best] * (tolerance + 6 / np.sqrt(sizes))
        return list(zip([model.langs[b] for b in best], belief.tolist(), (least > limit).tolist()))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(text_at).to_pylist()]
            lettered = [t for t in texts if any(map(str.isalpha, t))] if model else []
            judged = iter(judge(lettered) if lettered else [])
            found = [next(judged) if model and any(map(str.isalpha, t)) else ("und", 0.0, True) for t in texts]
            columns = batch.columns
            columns[out_at] = pa.StructArray.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*found), (pa.string(), pa.float64(), pa.bool_()))],
                names=["lang", "score", "rejected"])
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return table.mapInArrow(identify, table.schema)
