"""Secrets in texts: known forms, and strings of high sliding-window entropy.

Everything here is built-in column expressions, so texts never leave the JVM.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.components import unused

KINDS = ("assign", "access", "hex", "entropy")
ASSIGNED = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
LEAST_ASSIGNED = 8
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX_KEY = "(?<![0-9a-f])[0-9a-f]{32,}"
WINDOW = 20
CANDIDATE = "(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{%d,}" % WINDOW
#: Bits per character that a window must reach, by the class of the string around it.
HEX_BITS = 3.0
MIXED_BITS = 3.7
#: Forms that look random but are no secrets: UUIDs, dates and times, placeholders, a key printed
#: in manuals. Only what they cover is left out; the rest of the string is still measured.
ALLOWED = "|".join((
    "^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:T[0-9]{2,6}Z?)?(?![A-Za-z0-9])[/=_-]*",
    "(?<![A-Za-z0-9])(?i:examples?|placeholder|x{6,})(?![A-Za-z0-9])[/=_-]*",
    "^wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY$",
))
SPANS = "array<struct<start:int,kind:int,end:int>>"


def _always(match: Column) -> Column:
    return F.lit(True)


def spans(text: Column, pattern: str, kind: int, keep=_always) -> Column:
    """Where the pattern matches, for matches that ``keep`` accepts.

    Splitting at the pattern gives the gaps between the matches; adding up the lengths of
    gaps and matches gives the positions, in code points.
    """
    parts = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, match: F.struct(
            F.length(gap).alias("gap"),
            F.coalesce(F.length(match), F.lit(0)).alias("size"),
            (match.isNotNull() & keep(match)).alias("keep"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        span = F.struct(
            begin.alias("start"), F.lit(kind).alias("kind"), (begin + part["size"]).alias("end")
        )
        return F.struct(
            (begin + part["size"]).alias("at"),
            F.when(part["keep"], F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"),
        )

    found = F.aggregate(parts, start, add, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` neighbouring ASCII characters.

    One character enters and one leaves at each step; only their two counts change, and with
    them the sum of c*log2(c) over all counts c, from which the entropy follows. Texts shorter
    than the window have entropy 0.
    """

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)

    def step(state: Column, i: Column) -> Column:
        enters = F.ascii(F.substr(text, i, F.lit(1)))
        leaves = F.when(i > window, F.ascii(F.substr(text, i - window, F.lit(1)))).otherwise(-1)
        gone = F.when(leaves >= 0, F.get(state["counts"], leaves)).otherwise(0)
        there = F.get(state["counts"], enters) - F.when(leaves == enters, 1).otherwise(0)
        total = state["total"] - term(gone) + term(gone - 1) - term(there) + term(there + 1)
        return F.struct(
            F.transform(
                state["counts"],
                lambda c, at: c + F.when(at == enters, 1).otherwise(0) - F.when(at == leaves, 1).otherwise(0),
            ).alias("counts"),
            total.alias("total"),
            F.when(i >= window, F.greatest(state["best"], F.lit(log2(window)) - total / window))
            .otherwise(state["best"])
            .alias("best"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best")
    )
    steps = F.when(F.length(text) >= window, F.sequence(F.lit(1), F.length(text))).otherwise(
        F.array().cast("array<int>")
    )
    return F.aggregate(steps, start, step, lambda state: state["best"])


def _random_looking(match: Column) -> Column:
    def measured(part: Column) -> Column:
        bits = F.when(part.rlike("^[0-9A-Fa-f]+$"), HEX_BITS).otherwise(MIXED_BITS)
        mixed = part.rlike("[0-9]") & part.rlike("[A-Za-z]")
        return F.when(mixed, window_entropy(part) >= bits).otherwise(False)

    return F.exists(F.split(match, ALLOWED, -1), measured)


def _long_value(match: Column) -> Column:
    return F.length(F.regexp_extract(match, ASSIGNED, 2)) >= LEAST_ASSIGNED


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``secrets``: all secrets of ``text``, as (start, kind, end).

    Spans are ordered by start, then kind. ``kind`` is an index into KINDS; positions count
    code points and the end is exclusive. Kinds: values assigned to a name like password or
    token, access keys, long lower-case hexadecimal strings, and other strings with a window
    of characters spread like random ones. Spans of the last kind are left out where another
    span covers them, and where only forms in ALLOWED look random. A null or empty text has no spans. A column
    ``secrets`` that exists already is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(
        spans(text, ASSIGNED, 0, _long_value),
        spans(text, ACCESS_KEY, 1, _always),
        spans(text, HEX_KEY, 2, _always),
    )
    random = spans(text, CANDIDATE, 3, _random_looking)
    return (
        docs.drop("secrets")
        .withColumn("secrets", F.struct(known.alias("known"), random.alias("random")))
        .withColumn(
            "secrets",
            F.array_sort(
                F.concat(
                    "secrets.known",
                    F.filter(
                        "secrets.random",
                        lambda r: ~F.exists(
                            "secrets.known", lambda k: (k["start"] <= r["start"]) & (k["end"] >= r["end"])
                        ),
                    ),
                )
            ),
        )
    )


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows stay.

    Secrets that overlap are replaced together. ``n_chars``, where it exists, is counted anew
    for the texts that change. All other columns stay as they are, one named ``secrets`` too.
    """
    own = {c: unused("secrets", docs) for c in docs.columns if c.lower() == "secrets"}
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(state: Column, span: Column) -> Column:
        gap = F.substr("text", state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] < state["at"], state["done"])
            .otherwise(F.concat(state["done"], gap, F.lit(mark)))
            .alias("done"),
        )

    clean = F.aggregate(
        "secrets", start, cut, lambda state: F.concat(state["done"], F.substr("text", state["at"] + 1))
    )
    found = find_secrets(docs.withColumnsRenamed(own))
    out = found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return out.select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans, and a digest of the known forms."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        name = F.array(*(F.lit(k) for k in KINDS))
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ","
        )

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")

    known = F.filter("secrets", lambda s: s["kind"] != KINDS.index("entropy"))
    return found.select(
        "doc_id",
        counted("assign").alias("n_assign"),
        counted("access").alias("n_access"),
        counted("hex").alias("n_hex"),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
