"""Find credentials in texts, also those whose parts only give themselves away together.

Some secrets show by their form: an assigned password, an access key id, a long
hexadecimal string. Others are weak candidates: a user name, a random-looking
string or an address is harmless alone, but side by side they let someone in.
A weak candidate is therefore reported only when its complementary parts stand
within the same scope, some hundred characters around it.

Everything runs as Spark expressions. A pattern's matches and the gaps between
them give its spans; spans become rows, and an interval join over cells as wide
as the scope brings the parts together. A cell is summed up before the join, so
a text full of candidates never turns into all their pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.session import load_table, materialize

IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"

# Kinds in their order of report: pattern and the part of a credential that a match is.
STRONG = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        SECRET,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", IDENTIFIER),
    "hex": (r"[0-9a-f]{16,}", None),
}
WEAK = {
    "login": (
        r"""(?i:client_?id|account_?id|user_?name|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
        IDENTIFIER,
    ),
    "key": (r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", SECRET),
    "endpoint": (r"""(?:https?|ftp|jdbc:\w+|postgres|mysql|mongodb|redis)://[^\s"'<>]+""", ENDPOINT),
}
KINDS = {**STRONG, **WEAK}
_SHORTEST_VALUE = 12  # characters assigned to a password, token or key
_SPAN = "array<struct<start: int, kind_no: int, end: int, kind: string>>"


def _match(kind: str, gaps: str):
    """What is kept of a match and its index: the gap before it, its length and whether it counts."""

    def parts(match: Column, at: Column) -> Column:
        counts = F.lit(True)
        if kind == "assign":
            counts = F.length(F.regexp_extract(match, r"""[:=]\x20*["']?(.+)$""", 1)) >= _SHORTEST_VALUE
        return F.struct(F.col(gaps)[at].alias("gap"), F.length(match).alias("length"), counts.alias("counts"))

    return parts


def _matches(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with a column of matches for each kind, NULL where there is none."""
    for kind, (pattern, _) in KINDS.items():
        gaps = f"{kind}_gaps"
        docs = docs.withColumn(gaps, F.transform(F.split(text, pattern, -1), F.length))
        found = F.when(F.size(gaps) > 1, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
        docs = docs.withColumn(kind, F.transform(found, _match(kind, gaps))).drop(gaps)
    return docs


def _spans(marked: DataFrame) -> DataFrame:
    """A row for each match that counts: row, kind, kind_no, start and end in characters."""
    each = reduce(
        DataFrame.unionByName,
        [
            marked.where(F.col(kind).isNotNull()).select(
                "row", F.lit(kind).alias("kind"), F.lit(n).alias("kind_no"), F.posexplode(kind).alias("at", "match")
            )
            for n, kind in enumerate(KINDS)
        ],
    )
    so_far = Window.partitionBy("row", "kind_no").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(so_far).cast("int")
    each = each.withColumn("end", end).withColumn("start", F.col("end") - F.col("match.length"))
    return each.where("match.counts").select("row", "kind", "kind_no", "start", "end")


def _linked(spans: DataFrame, scope: int) -> DataFrame:
    """The weak spans whose complementary parts begin at most ``scope`` characters away."""
    part = F.create_map(*[F.lit(v) for kind, (_, role) in KINDS.items() if role for v in (kind, role)])
    parts = spans.withColumns({"part": part[F.col("kind")], "cell": F.floor(F.col("start") / scope)}).where("part is not null")
    cells = parts.groupBy("row", "cell", "part").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    cells = cells.withColumnRenamed("part", "other")
    weak = parts.where(F.col("kind").isin(list(WEAK)))
    around = weak.withColumn("cell", F.explode(F.array(*[F.col("cell") + i for i in (-1, 0, 1)])))
    near = (F.col("last") >= F.col("start") - scope) & (F.col("first") <= F.col("start") + scope)
    met = around.join(cells, ["row", "cell"]).where(near & (F.col("other") != F.col("part")))
    has = lambda role: F.max(F.col("other") == role)
    found = met.groupBy("row", "kind", "kind_no", "start", "end", "part").agg(has(IDENTIFIER).alias("id"), has(SECRET).alias("key"))
    complete = F.when(F.col("part") == IDENTIFIER, F.col("key")).when(F.col("part") == SECRET, F.col("id"))
    return found.where(complete.otherwise(F.col("id") & F.col("key"))).select(*spans.columns)


def _scan(docs: DataFrame, kept: list[Column], text_col: str, scope: int) -> tuple[DataFrame, DataFrame]:
    """``kept`` columns of all rows with a row number and their matches; and the sorted spans by row number."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # Written once: the numbers tell repeated rows apart and must not change between uses.
    scanned = docs.select(F.monotonically_increasing_id().alias("row"), text.alias("scanned"), *kept)
    marked = materialize(_matches(scanned, F.col("scanned")).drop("scanned"))
    spans = materialize(_spans(marked))
    reported = spans.where(F.col("kind").isin(list(STRONG))).unionByName(_linked(spans, scope))
    span = F.struct("start", "kind_no", "end", "kind")
    return marked, reported.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 300) -> DataFrame:
    """The id and secrets of every row: an array of start, kind_no, end and kind, in that order of sorting.

    Positions count characters; ends are exclusive. Rows without secrets, with
    a NULL or empty text among them, have an empty array. Repeated rows and
    rows with a NULL id are scanned like any other. Other columns are ignored;
    an empty table gives no rows.
    """
    marked, spans = _scan(docs, [F.col(id_col).alias("id")], text_col, scope)
    found = marked.select("row", "id").join(spans, "row", "left")
    return found.select(F.col("id").alias(id_col), F.coalesce("spans", F.array().cast(_SPAN)).alias("secrets"))


def redact_secrets(docs: DataFrame, text_col: str = "text", scope: int = 300, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with ``mask`` in place of each secret, or of several that overlap; nothing else changes."""
    marked, spans = _scan(docs, [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")], text_col, scope)
    suspect = reduce(Column.__or__, [F.col(kind).isNotNull() for kind in KINDS])
    text = F.col(f"doc.`{text_col}`")

    def cut(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        longer = F.when(span["start"] >= done["at"], F.concat(done["text"], kept, F.lit(mask))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), longer.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    clean = F.when(F.col("spans").isNull(), text).otherwise(F.aggregate("spans", start, cut, rest))
    found = marked.where(suspect).join(spans, "row", "left").select(F.col("doc").withField(f"`{text_col}`", clean).alias("doc"))
    return marked.where(~suspect).select("doc").union(found).select("doc.*")


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and a checksum of the strong kinds, and all spans as text."""
    found = find_secrets(load_table(spark, root, "documents"))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    strong = F.filter("secrets", lambda s: s["kind"].isin(list(STRONG)))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in STRONG]
    return found.select("doc_id", *counts, F.sha2(listed(strong), 256).alias("base_sha256"), listed("secrets").alias("spans"))
