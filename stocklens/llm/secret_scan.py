"""Finding secrets: known shapes by pattern, other random strings by character Markov models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.text_counts import let
from stocklens.sources.tables import read_table

# Kinds with a known shape, in the order in which spans of equal start are listed. Only an
# assignment needs a second look: its value must have 12 characters or more.
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
SHAPES = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}
MIN_VALUE = 12
# Strings without a known shape are judged from this length on.
RANDOM = r"[A-Za-z0-9+/_=-]{16,}"

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
STATES = len(ALPHABET) + 1  # all other characters share state 0

# Documents whose words train the models, and the mean log-likelihood ratio per character
# pair (in nats) from which a string counts as random. Of held-out random strings of
# 16 characters, 98 % or more reach this ratio, with or without digits; plain numbers and dates don't.
TRAINING_DOCUMENTS = 2000
MIN_RATIO = 0.5

# Non-characters that no pattern can match: the first marks matches, the second replaces it.
MARK, STAND_IN = "￿", "￾"


def match_spans(text: Column, pattern: str) -> Column:
    """``array<struct<start, end, found>>`` of the pattern's matches, in characters."""
    marked = F.regexp_replace(F.translate(text, MARK, STAND_IN), pattern, f"{MARK}$0{MARK}")
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,end:int,found:string>>").alias("spans"))

    def step(acc: Column, part: Column) -> Column:
        end = acc["at"] + F.length(part["text"])
        span = F.struct(acc["at"].alias("start"), end.alias("end"), part["text"].alias("found"))
        return F.struct(end.alias("at"), F.when(
            part["i"] % 2 == 1, F.array_append(acc["spans"], span)).otherwise(acc["spans"])
            .alias("spans"))

    # Splitting at the marks leaves the matches at the odd places.
    return let(F.split(marked, MARK), lambda parts: F.when(F.size(parts) > 1, F.aggregate(
        F.transform(parts, lambda p, i: F.struct(p.alias("text"), i.alias("i"))), zero, step
    )["spans"]).otherwise(zero["spans"]))


def _pair_states(word: Column) -> Column:
    """The word's consecutive character pairs as numbers below ``STATES ** 2``."""
    def state(i: Column) -> Column:
        return F.instr(F.lit(ALPHABET), F.substring(word, i, F.lit(1)))

    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(word) - 1, F.lit(1))),
                       lambda i: state(i) * STATES + state(i + 1))


def labelled_words(documents: DataFrame, n_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``(word, is_random)`` samples from the ``n_documents`` documents of lowest doc_id.

    Their words of eight or more letters are the ordinary identifiers, each also in capitals,
    with a date and as a plain number, since ordinary strings hold those too. Digests of the same words, written
    in base 64 and in upper-case hexadecimal, are the random strings.
    """
    last = documents.select("doc_id").orderBy(F.col("doc_id").asc_nulls_last()).limit(
        n_documents).agg(F.max("doc_id")).first()[0]
    words = documents.where(F.col("doc_id") <= F.lit(last)).select(F.explode(
        F.regexp_extract_all("text", F.lit("[A-Za-z_]{8,}"), F.lit(0))).alias("word")).distinct()
    digest, number = F.sha2("word", 256), F.crc32("word")
    day = F.date_add(F.lit("2000-01-01").cast("date"), (number % 10000).cast("int"))
    ordinary = [F.col("word"), F.upper("word"), F.concat_ws("_", "word", day), F.concat(number, number % 9973)]
    random = [F.rtrim(F.base64(F.unhex(digest)), F.lit("=")), F.upper(F.substring(digest, 1, 32))]
    return words.select(F.inline(F.array(*(
        F.struct(word.alias("word"), F.lit(is_random).alias("is_random"))
        for is_random, group in ((False, ordinary), (True, random)) for word in group))))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, random over ordinary.

    Both first-order Markov models add one to each count. A character after itself counts for
    neither, so ruled lines and drawn-out words are not random. The table has ``STATES ** 2``
    entries whatever the number of samples.
    """
    from math import log

    counts = {True: [1] * STATES**2, False: [1] * STATES**2}
    pairs = samples.where("length(word) > 1").select(
        "is_random", F.explode(_pair_states(F.col("word"))).alias("pair"))
    for row in pairs.groupBy("is_random", "pair").count().collect():
        counts[row["is_random"]][row["pair"]] += row["count"]
    totals = {label: [sum(table[s * STATES:(s + 1) * STATES]) for s in range(STATES)]
              for label, table in counts.items()}
    return [0.0 if i // STATES == i % STATES else log(counts[True][i] / totals[True][i // STATES])
            - log(counts[False][i] / totals[False][i // STATES]) for i in range(STATES**2)]


def mean_ratio(word: Column, ratios: list[float]) -> Column:
    """The word's log-likelihood ratio divided by its number of character pairs."""
    table = F.split(F.lit(" ".join(f"{r:.4f}" for r in ratios)), " ").cast("array<double>")
    pairs = _pair_states(word)
    return F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + table[p]) / F.size(pairs)


def secret_spans(text: Column, ratios: list[float], min_ratio: float = MIN_RATIO) -> Column:
    """``array<struct<start, order, kind, end>>`` of all secrets, sorted by start and kind.

    Strings of kind ``random`` are added where they touch no span of a known shape.
    """
    def labelled(spans: Column, order: int, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
            s["end"].alias("end")))

    def known(text: Column) -> Column:
        found = {kind: match_spans(text, pattern) for kind, pattern in SHAPES.items()}
        found["assign"] = F.filter(found["assign"], lambda s: F.length(
            F.regexp_extract(s["found"], ASSIGN, 1)) >= MIN_VALUE)
        return F.concat(*(labelled(s, i, kind) for i, (kind, s) in enumerate(found.items())))

    def random(text: Column, shaped: Column) -> Column:
        return labelled(F.filter(match_spans(text, RANDOM), lambda s: (
            mean_ratio(s["found"], ratios) >= min_ratio)
            & ~F.exists(shaped, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))),
            len(SHAPES), "random")

    return let(F.coalesce(text, F.lit("")), lambda t: let(known(t), lambda shaped: F.sort_array(
        F.concat(shaped, random(t, shaped)))))


def scan_documents(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """``(doc_id, secrets)`` per document; a null or empty text has an empty array."""
    return documents.select("doc_id", F.explode(F.array(
        secret_spans(F.col("text"), ratios))).alias("secrets"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts by kind and ``kind:start:end`` spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = scan_documents(documents, train_ratios(labelled_words(documents)))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return scanned.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in SHAPES),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "random")), 256)
        .alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
