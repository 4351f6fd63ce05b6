"""Find credentials in texts: certain secrets by their form, weaker ones by the parts around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscore.session import checkpoint_root, stage_table

#: A secret assigned to a telling name; the second group holds the secret.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of spans in report order: name, the part of a login that it is, whether it counts alone, pattern.
KINDS = [
    ("assign", "secret", True, ASSIGN),
    ("access", "identifier", True, r"AKIA[A-Z0-9]{16,}"),
    ("hex", "secret", True, r"[0-9a-f]{24,}"),
    ("login", "identifier", False,
     r"""(?i)\b(?:user(?:name|_?id)?|login|account(?:_?id)?|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@+-]{3,}"""),
    ("key", "secret", False,
     r"""(?i)\b(?:pass|pwd|key|auth|credentials?|(?:private|access|account)_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}"""
     r"""|(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"""),
    ("endpoint", "endpoint", False,
     r"""(?i)\b(?:https?|s3a?|s?ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+"""
     r"""|\b(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:-]{4,}"""),
]
#: Shortest secret that an assignment must hold.
ASSIGNED_LETTERS = 6


def _found(text: Column, kind: int) -> Column:
    """Matches of a kind in order: characters between the one before and this one, length, and whether it counts."""
    name, _, _, pattern = KINDS[kind]
    counts = lambda match: F.lit(True)
    if name == "assign":
        counts = lambda match: F.length(F.regexp_extract(match, pattern, 2)) >= ASSIGNED_LETTERS
    spans = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, match: F.struct(
            F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.length(match).alias("length"), counts(match).alias("counts")
        ),
    )
    return F.when(text.rlike(pattern), F.filter(spans, lambda x: x["length"].isNotNull()))


def _has(part: str) -> Column:
    """Whether a row has spans of a part of a login."""
    return F.greatest(*[F.col(name).isNotNull() for name, of, _, _ in KINDS if of == part])


def _locate(rows: DataFrame) -> DataFrame:
    """One row per span that counts, with its ``start`` and ``end`` in code points."""
    spans = rows.select("row", F.posexplode("spans").alias("place", "span")).select("row", "place", "span.*")
    end = F.expr("sum(gap + length) OVER (PARTITION BY row, kind ORDER BY place)")
    return spans.withColumn("end", end).where("counts").select(
        "row", "kind", (F.col("end") - F.col("length")).alias("start"), "end"
    )


def link_weak_spans(spans: DataFrame, reach: int) -> DataFrame:
    """Weak spans that complete a login with other spans in their scope.

    ``spans`` has ``row``, ``kind``, ``start`` and ``end``. A scope goes from ``reach`` characters before a weak
    span to ``reach`` after it. Spans are joined with the scopes that they overlap through
    stretches of the text, so a span meets only what stands near it. A scope must hold an identifier and a
    secret, and besides either a span that counts alone or an endpoint. A weak span over one
    that counts alone says nothing new and is left out.
    """
    of = lambda test: F.col("kind").isin([i for i, kind in enumerate(KINDS) if test(kind)])
    parts = spans.select(
        "row", F.col("start").alias("part_start"), F.col("end").alias("part_end"), of(lambda k: k[2]).alias("certain"),
        *[of(lambda k: k[1] == part).alias(part) for part in ("identifier", "secret", "endpoint")],
    )
    stretch = 2 * reach
    parts = parts.withColumn("stretch", F.explode(F.expr(f"sequence(part_start div {stretch}, (part_end - 1) div {stretch})")))
    scopes = spans.where(of(lambda k: not k[2])).withColumn("stretch", F.explode(F.expr(
        f"sequence(greatest(start - {reach}, 0) div {stretch}, (end + {reach} - 1) div {stretch})"
    )))
    return (
        scopes.join(parts, ["row", "stretch"])
        .where(f"part_start < end + {reach} AND part_end > start - {reach}")
        .groupBy("row", "kind", "start", "end")
        .agg(*[F.max(x).alias(x) for x in ("certain", "identifier", "secret", "endpoint")],
             F.max(F.expr("certain AND part_start < end AND part_end > start")).alias("known"))
        .where("identifier AND secret AND (certain OR endpoint) AND NOT known")
        .select("row", "kind", "start", "end")
    )


def linked_secrets(documents: DataFrame, reach: int = 300) -> DataFrame:
    """Spans of secrets in the ``text`` of every document.

    Returns ``doc_id``, the numbers of spans that count alone (``n_assign``, ``n_access``, ``n_hex``),
    ``base_sha256`` of those spans and ``spans`` with the weak ones too. Spans are written
    ``kind:start:end``, joined by commas in order of start and kind, in code points from 0 with the end exclusive.
    Logins, keys and endpoints are weak: they are reported only where they complete each other
    within ``reach`` characters. A null or empty text has no spans. Repeated rows get a row each, and other
    columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    names = [kind[0] for kind in KINDS]
    found = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        *[_found(F.col("text"), i).alias(name) for i, name in enumerate(names)],
    )
    # A text without an identifier or a secret holds no login, so its weak spans can't count.
    login = _has("identifier") & _has("secret")
    kept = [F.coalesce(name if certain else F.when(login, F.col(name)), F.array()) for name, _, certain, _ in KINDS]
    rows = stage_table(spark, found.select("row", "doc_id", F.concat(*kept).alias("spans")), "secret_spans")

    spans = _locate(rows)
    certain = F.col("kind").isin([i for i, kind in enumerate(KINDS) if kind[2]])
    reported = spans.where(certain).union(link_weak_spans(spans, reach))
    name = F.element_at(F.array(*map(F.lit, names)), F.col("kind") + 1)
    written = F.concat_ws(":", name, "start", "end")
    ordered = lambda only: F.transform(
        F.array_sort(F.collect_list(F.when(only, F.struct("start", "kind", written.alias("text"))))), lambda x: x["text"]
    )
    reports = reported.groupBy("row").agg(
        *[F.count_if(F.col("kind") == i).alias(f"n_{names[i]}") for i in range(3)],
        F.concat_ws(",", ordered(certain)).alias("base"), F.concat_ws(",", ordered(F.lit(True))).alias("spans"),
    )
    return rows.drop("spans").join(reports, "row", "left").select(
        "doc_id", *[F.coalesce(f"n_{x}", F.lit(0)).alias(f"n_{x}") for x in names[:3]],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
    )
