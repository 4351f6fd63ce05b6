"""Round trips of the CSV export, the archive upsert and the ingest quarantine."""

import os

from pyspark.sql import functions as F

from compare import assert_same_rows
from marketscore import jobs
from marketscore.sources.exports import read_scores_csv, upsert_archive, write_scores_csv
from marketscore.sources.ingest import ingest_export, quarantine
from marketscore.sources.survey import read_survey, survey_schema
from marketscore.sources.versioned import latest_version


def test_csv_round_trip_keeps_nulls_and_order(spark, data_root, scratch_dir):
    scores = jobs.score_markets(spark, os.path.join(data_root, "odd"))
    out = os.path.join(scratch_dir, "scores_csv")
    write_scores_csv(scores, out)
    write_scores_csv(scores, out)  # overwriting gives the same files
    back = read_scores_csv(spark, out)
    assert_same_rows(back.toPandas(), scores.toPandas())
    parts = sorted(f for f in os.listdir(out) if f.endswith(".csv"))
    text = "".join(open(os.path.join(out, f)).read() for f in parts)
    lines = text.splitlines()
    assert lines[0].startswith("country,survey_round,state,county,location,mfs_accessibility_pillar_score")
    assert sum(1 for line in lines if line.startswith("country,")) == len(parts)
    assert ",NA" in text
    rows = [line.split(",")[:5] for line in lines if not line.startswith("country,")]
    keys = [tuple((v == "NA", v) for v in r) for r in rows]
    assert keys == sorted(keys)


def test_archive_upsert_is_idempotent(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    root = os.path.join(scratch_dir, "archive")
    published = spark.read.parquet(os.path.join(data_dir, "published_scores.parquet"))
    first = upsert_archive(spark, root, published.limit(0).unionByName(published))
    new = jobs.score_markets(spark, data_dir)
    second = upsert_archive(spark, root, new)
    third = upsert_archive(spark, root, new)
    assert latest_version(spark, root) == third
    a, b = spark.read.parquet(second).toPandas(), spark.read.parquet(third).toPandas()
    assert_same_rows(a, b)
    expected = jobs.publish_scores_archive(spark, data_dir).toPandas()
    assert_same_rows(b, expected)
    keys = ["country", "survey_round", "state", "county", "location"]
    assert spark.read.parquet(first).count() == published.select(keys).distinct().count()


def test_ingest_writes_each_submission_once(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    export = os.path.join(data_dir, "vendor_interviews.parquet")
    table, bad = os.path.join(scratch_dir, "survey"), os.path.join(scratch_dir, "quarantine")
    ingest_export(spark, export, table, bad)
    ingest_export(spark, export, table, bad)  # a rerun after a stop
    stored = spark.read.parquet(table)
    assert stored.count() == stored.select("submission_id").distinct().count()
    survey = read_survey(spark, data_dir)
    reasons = quarantine(survey)
    flagged = reasons.select("submission_id").distinct()
    expected_ids = survey.select("submission_id").distinct().join(flagged, "submission_id", "left_anti")
    assert stored.count() == expected_ids.count()
    assert spark.read.parquet(bad).count() == reasons.count()


def test_quarantine_reasons(spark):
    # Made-up rows for the test: one per broken rule, and one clean row.
    schema = survey_schema()
    base = {f.name: None for f in schema.fields}
    good = dict(base, submission_id=1, interview_uuid="u1", survey_round="2024-05", country="KVR", state="s",
                county="c", accessibility_physical_curfew=1, sorghum_price_unit_ssp=10.0)
    rows = [
        good,
        dict(good, submission_id=2, interview_uuid="u2", county=None),
        dict(good, submission_id=3, interview_uuid="u3", accessibility_physical_curfew=2),
        dict(good, submission_id=4, interview_uuid="u4", sorghum_price_unit_ssp=-1.0),
        dict(good, submission_id=5, interview_uuid="u5", survey_round="2024-13"),
        dict(good, submission_id=6, interview_uuid="u6", rice_wholesale_stock_current=float("nan"), location=None),
        dict(good, submission_id=6, interview_uuid="u6", rice_wholesale_stock_current=float("nan"), location=None),
    ]
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    got = sorted((r["submission_id"], r["reason"]) for r in quarantine(df).collect())
    assert got == [(2, "missing_key"), (3, "bad_option"), (4, "negative_number"), (5, "bad_round"),
                   (6, "negative_number")]


def test_score_table_replaces_only_rounds_written(spark, data_root, scratch_dir):
    from marketscore.sources.exports import read_score_table, write_score_table

    scores = jobs.score_markets(spark, os.path.join(data_root, "sf0.001"))
    path = os.path.join(scratch_dir, "scores")
    write_score_table(scores, path)
    one_round = scores.where(F.col("survey_round") == "2024-05").withColumn("mfs_score", F.lit(-1.0))
    write_score_table(one_round, path)
    back = read_score_table(spark, path)
    assert back.count() == scores.count()
    changed = back.where(F.col("mfs_score") == -1.0)
    assert changed.count() == one_round.count()
    assert changed.where(F.col("survey_round") != "2024-05").count() == 0


def test_points_quarantine_and_layer_rejection(spark, data_root):
    from marketscore.plans.geometry import validated_vertices
    from marketscore.plans.map_layers import split_market_points

    locations = spark.read.parquet(os.path.join(data_root, "odd", "market_locations.parquet"))
    points, held = split_market_points(locations)
    assert points.count() + held.count() == locations.count()
    assert held.where(F.col("x").isNotNull() & F.col("y").isNotNull()).count() == 0
    assert held.where(F.col("location").isNull()).count() == 0
    vertices = spark.read.parquet(os.path.join(data_root, "odd", "boundary_vertices.parquet"))
    # Made-up damage for the test: drop one vertex from the middle of one county ring.
    victim = vertices.where((F.col("layer") == "county")).agg(F.min("feature_id")).first()[0]
    damaged = vertices.where(~((F.col("feature_id") == victim) & (F.col("ring_id") == 0) & (F.col("seq") == 1)))
    kept = {r["layer"] for r in validated_vertices(damaged).select("layer").distinct().collect()}
    assert kept == {"country", "state"}


def test_survey_csv_reader_normalises_headers(spark, scratch_dir):
    from marketscore.operators.columns import survey_layout
    from marketscore.sources.survey import read_survey_csv
    from marketscore.spec import DEFAULT_SPEC
    import dataclasses

    path = os.path.join(scratch_dir, "survey.csv")
    # Made-up export for the test, with slash-separated option headers and an 'NA' answer.
    with open(path, "w") as f:
        f.write("state,county,location,accessibility_physical/curfew,rice_price_unit_ssp,accessibility_social_access\n")
        f.write("s,c,m,1,12.5,NA\n")
        f.write("s,c,,0,,yes\n")
    df = read_survey_csv(spark, path, dataclasses.replace(DEFAULT_SPEC, separator="."))
    assert df.columns[3] == "accessibility_physical.curfew"
    rows = df.collect()
    assert rows[0]["accessibility_social_access"] == "NA" and rows[1]["location"] is None
    assert rows[0]["rice_price_unit_ssp"] == 12.5 and rows[1]["rice_price_unit_ssp"] is None
    assert dict(df.dtypes)["accessibility_physical.curfew"] == "int"
    spec = dataclasses.replace(DEFAULT_SPEC, separator=".")
    assert survey_layout(df.columns, spec, strict=False).physical == ("accessibility_physical.curfew",)


def test_map_input_readers(spark, data_root, scratch_dir):
    from marketscore.sources.map_inputs import read_boundaries, read_locations_csv

    path = os.path.join(scratch_dir, "locations.csv")
    # Made-up coordinate list for the test; one point lacks coordinates.
    with open(path, "w") as f:
        f.write("country,state,county,location,label,x,y\n")
        f.write("X,s,c,Kol Town,Kol,30.5,7.25\n")
        f.write('X,s,c,"Sana\'a, Old",Sana,NA,NA\n')
    rows = read_locations_csv(spark, path).collect()
    assert rows[0]["x"] == 30.5 and rows[1]["location"] == "Sana'a, Old" and rows[1]["x"] is None
    features, vertices = read_boundaries(spark, os.path.join(data_root, "sf0.001"), "state")
    assert {r["layer"] for r in features.select("layer").distinct().collect()} == {"state"}
    assert {r["layer"] for r in vertices.select("layer").distinct().collect()} == {"state"}


def test_dotted_csv_export_scores_like_the_table(spark, data_root, scratch_dir):
    import dataclasses

    import pyarrow.parquet as pq

    from marketscore.plans.scoring import score_markets
    from marketscore.sources.survey import OPTION_FAMILIES, read_survey_csv
    from marketscore.spec import DEFAULT_SPEC

    data_dir = os.path.join(data_root, "sf0.001")
    table = pq.read_table(os.path.join(data_dir, "vendor_interviews.parquet")).to_pandas()
    renamed = {f"{fam}_{opt}": f"{fam}/{opt}" for fam, opts in OPTION_FAMILIES.items() for opt in opts}
    path = os.path.join(scratch_dir, "export.csv")
    table.drop(columns=["enumerator_notes"]).rename(columns=renamed).to_csv(path, index=False)
    dotted = dataclasses.replace(DEFAULT_SPEC, separator=".")
    from_csv = score_markets(read_survey_csv(spark, path, dotted), dotted)
    from_table = jobs.score_markets(spark, data_dir)
    assert_same_rows(from_csv.toPandas(), from_table.toPandas())


def test_command_line_score_task(spark, data_root, scratch_dir):
    from marketscore.__main__ import main
    from marketscore.sources.exports import read_score_table

    data_dir = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "scores")
    main(["score", data_dir, out])
    assert_same_rows(read_score_table(spark, out).toPandas(), jobs.score_markets(spark, data_dir).toPandas())
