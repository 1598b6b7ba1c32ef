"""Hand-derived cases for the history, gauge and sample operators."""

from __future__ import annotations

import datetime as dt


from canalcast.columns import SAMPLE_COLUMNS, STORED_COLUMNS, column_type
from canalcast.operators import gauges as G
from canalcast.operators import history as H
from canalcast.operators import samples as S
from canalcast.sources.payloads import decode_catalog, decode_gauge_readings

D = dt.date
PAYLOAD_SCHEMA = "source string, site_id bigint, station string, parameter string, ts_id string, fetched_at timestamp, body string"
T0 = dt.datetime(2026, 3, 2, 6, 0, tzinfo=dt.timezone.utc)


def stored_rows(spark, rows):
    """History rows from dicts; every unnamed column is null."""
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, column_type(c)) for c in STORED_COLUMNS])
    return spark.createDataFrame([tuple(r.get(c) for c in STORED_COLUMNS) for r in rows], schema)


def test_rolling_rain_counts_rows_and_skips_nulls(spark):
    days = [D(2024, 1, d) for d in (1, 2, 3, 4, 8)]
    rain = [1.0, None, None, 2.5, 4.0]
    df = stored_rows(spark, [{"site_id": 1, "datum": d, "neerslag_mm": r} for d, r in zip(days, rain)])
    got = H.rolling_rain(df).orderBy("datum").collect()
    assert [r.neerslag_24u_mm for r in got] == rain
    assert [r.neerslag_48u_mm for r in got] == [1.0, 1.0, None, 2.5, 6.5]
    assert [r.neerslag_72u_mm for r in got] == [1.0, 1.0, 1.0, 2.5, 6.5]


def test_rolling_rain_sums_exactly(spark):
    df = stored_rows(spark, [{"site_id": 1, "datum": D(2024, 1, d), "neerslag_mm": v} for d, v in [(1, 0.05), (2, 0.1)]])
    got = H.rolling_rain(df).orderBy("datum").collect()
    assert got[1].neerslag_48u_mm == 0.2


def test_missing_range(spark):
    sites = spark.createDataFrame([(1,), (2,), (3,)], "site_id bigint")
    hist = stored_rows(spark, [{"site_id": 2, "datum": D(2024, 1, 20)}, {"site_id": 3, "datum": D(2024, 1, 30)}])
    got = {r.site_id: (r.start_datum, r.eind_datum) for r in H.missing_range(sites, hist, "2024-01-30").collect()}
    assert got == {1: (D(2023, 11, 2), D(2024, 1, 30)), 2: (D(2024, 1, 21), D(2024, 1, 30))}


def test_merge_keeps_stored_row_whole(spark):
    stored = stored_rows(spark, [{"site_id": 1, "datum": D(2024, 1, 2), "neerslag_mm": None, "ss_ecoli": 5.0}])
    new = stored_rows(spark, [
        {"site_id": 1, "datum": D(2024, 1, 2), "neerslag_mm": 9.9},
        {"site_id": 1, "datum": D(2024, 1, 3), "neerslag_mm": 1.0},
    ])
    got = {r.datum: r for r in H.merge_history(stored, new).collect()}
    assert got[D(2024, 1, 2)].neerslag_mm is None and got[D(2024, 1, 2)].ss_ecoli == 5.0
    assert got[D(2024, 1, 3)].neerslag_mm == 1.0


def test_overlay_clears_removed_samples_but_keeps_unsampled_sites(spark):
    hist = stored_rows(spark, [
        {"site_id": 1, "datum": D(2024, 1, 1), "ss_ecoli": 999.0},
        {"site_id": 2, "datum": D(2024, 1, 1), "ss_ecoli": 999.0},
    ])
    samples = stored_rows(spark, [{"site_id": 1, "datum": D(2024, 1, 2), "ss_ecoli": 10.0}]).select(
        "site_id", "datum", *SAMPLE_COLUMNS
    )
    got = {r.site_id: r.ss_ecoli for r in H.overlay_samples(hist, samples).collect()}
    assert got == {1: None, 2: 999.0}


def test_history_gaps(spark):
    hist = stored_rows(spark, [{"site_id": 1, "datum": D(2024, 1, d)} for d in (1, 2, 5, 5)])
    assert sorted(r.datum for r in H.history_gaps(hist).collect()) == [D(2024, 1, 3), D(2024, 1, 4)]


def payloads(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def test_catalog_first_listed_series_resolves(spark):
    p = payloads(spark, [
        ("catalog", 1, "st", "afvoer", None, T0, '[["ts_id"],[12],[13]]'),
        ("catalog", 1, "st2", "afvoer", None, T0, '[["ts_id"]]'),
    ])
    config = spark.createDataFrame(
        [(1, "st", "afvoer", "kanaal_afvoer", True), (1, "st2", "afvoer", "kanaal_peil", False)],
        "site_id bigint, station string, parameter string, prefix string, heeft_min boolean",
    )
    got = G.resolve_series(config, decode_catalog(p)).collect()
    assert [(r.prefix, r.ts_id) for r in got] == [("kanaal_afvoer", "12")]


def test_bad_gauge_bodies_give_no_readings(spark):
    bodies = ["[]", "[{}]", "{oops", '{"code":"err"}', ""]
    p = payloads(spark, [("gauge", 1, None, None, "12", T0, b) for b in bodies])
    assert decode_gauge_readings(p).count() == 0


def test_gauge_daily_stats_mean_max_min(spark):
    body = ('[{"data":[["2026-03-01T00:00:00.000+01:00",1],["2026-03-01T00:15:00.000+01:00",2],'
            '["2026-03-01T00:30:00.000+01:00","2"],["2026-03-01T00:45:00.000+01:00","n/a"],'
            '["2026-03-02T00:00:00.000+01:00","n/a"]]}]')
    p = payloads(spark, [("gauge", 1, None, None, "12", T0, body)])
    resolved = spark.createDataFrame(
        [(1, "st", "afvoer", "kanaal_afvoer", True, "12")],
        "site_id bigint, station string, parameter string, prefix string, heeft_min boolean, ts_id string",
    )
    got = {r.datum: (r.gem, r.max, r.min) for r in G.gauge_daily_stats(decode_gauge_readings(p), resolved).collect()}
    assert got == {D(2026, 3, 1): (1.667, 2.0, 1.0), D(2026, 3, 2): (None, None, None)}


def test_gauges_wide_and_weather_spine(spark):
    stats = spark.createDataFrame(
        [(1, "kanaal_peil", D(2024, 1, 1), 1.0, 1.0, None), (1, "kanaal_peil", D(2024, 1, 2), 2.0, 2.0, None),
         (1, "opw_peil", D(2024, 1, 2), 3.0, 3.0, None), (1, "opw_peil", D(2024, 1, 3), 4.0, 4.0, None)],
        "site_id bigint, prefix string, datum date, gem double, max double, min double",
    )
    wide = G.gauges_wide(stats)
    assert sorted(r.datum.day for r in wide.collect()) == [1, 2, 3]
    weather = spark.createDataFrame([(1, D(2024, 1, 1)), (1, D(2024, 1, 2))], "site_id bigint, datum date")
    got = {r.datum.day: (r.kanaal_peil_gem, r.opw_peil_gem) for r in G.attach_gauges(weather, wide).collect()}
    assert got == {1: (1.0, None), 2: (2.0, 3.0)}


SUBMISSION_COLUMNS = ["datum", *SAMPLE_COLUMNS]


def submissions(spark, rows):
    schema = "site_id bigint, seq bigint, " + ", ".join(f"{c} string" for c in SUBMISSION_COLUMNS)
    full = [(r["site_id"], r["seq"], *[r.get(c) for c in SUBMISSION_COLUMNS]) for r in rows]
    return spark.createDataFrame(full, schema)


def test_upsert_replaces_whole_row(spark):
    stored = stored_rows(spark, [{"site_id": 1, "datum": D(2025, 7, 1), "ss_watertemp_c": 12.0, "ss_ecoli": 100.0}]).select(
        "site_id", "datum", *SAMPLE_COLUMNS
    )
    subs = submissions(spark, [{"site_id": 1, "seq": 5, "datum": " 2025-07-01\t", "ss_watertemp_c": "", "ss_ecoli": "80"}])
    got = S.upsert_samples(stored, S.accepted_submissions(subs)).collect()
    assert [(r.ss_watertemp_c, r.ss_ecoli) for r in got] == [(None, 80.0)]


def test_validation_rejects_dateless_and_warns_on_hints(spark):
    subs = submissions(spark, [
        {"site_id": 1, "seq": 1, "datum": "", "ss_watertemp_c": "12"},
        {"site_id": 1, "seq": 2, "datum": "2025-07-01", "ss_watertemp_c": "12.34", "ss_ecoli": "12.50",
         "cyano_observatie": "2", "cyano_microcystins": "0.125", "ref1_ecoli": "1e3", "notities": "x"},
        {"site_id": 1, "seq": 2, "datum": "2025-07-01", "ss_watertemp_c": "12.34", "ss_ecoli": "12.50",
         "cyano_observatie": "2", "cyano_microcystins": "0.125", "ref1_ecoli": "1e3", "notities": "x"},
        {"site_id": 1, "seq": 3, "datum": "2025-02-30", "ss_watertemp_c": "12.50", "ss_ecoli": "abc"},
    ])
    got = {r.seq: (r.accepted, r.warnings) for r in S.validate_submissions(subs).collect()}
    assert got == {
        1: (False, []),
        2: (True, ["ss_watertemp_c", "ss_ecoli", "cyano_observatie", "cyano_microcystins"]),
        3: (False, ["ss_ecoli"]),
    }


def test_recent_samples_display(spark):
    rows = [{"site_id": 1, "datum": D(2025, 1, d), "ss_watertemp_c": 10.5, "ss_ecoli": 130.0} for d in range(1, 12)]
    rows.append({"site_id": 1, "datum": D(2025, 1, 12), "ss_watertemp_c": None, "ss_ecoli": 0.0})
    samples = stored_rows(spark, rows).select("site_id", "datum", *SAMPLE_COLUMNS)
    got = S.sample_summary(S.latest_samples(samples), keep=("rank",)).orderBy("rank").collect()
    assert len(got) == 10
    assert (got[0].datum, got[0].ss_watertemp_c, got[0].ss_ecoli, got[0].notities) == ("2025-01-12", "—", "0", "")
    assert (got[1].ss_watertemp_c, got[1].ss_ecoli) == ("10.5", "130")


def test_json_record_has_explicit_nulls_and_plain_text(spark):
    import json

    rows = [{"site_id": 1, "datum": D(2025, 1, 1), "ss_ecoli": 130.0, "notities": "value: NaN, µ \"ok\""}]
    samples = stored_rows(spark, rows).select("site_id", "datum", *SAMPLE_COLUMNS)
    text = samples.select(S.sample_json(samples).alias("j")).first().j
    record = json.loads(text)
    assert record["datum"] == "2025-01-01" and record["ss_ecoli"] == 130 and record["ss_watertemp_c"] is None
    assert record["notities"] == "value: NaN, µ \"ok\"" and "µ" in text
    assert list(record) == ["datum", *SAMPLE_COLUMNS]


def test_superseded_submissions(spark):
    subs = submissions(spark, [
        {"site_id": 1, "seq": 1, "datum": "2025-07-01"},
        {"site_id": 1, "seq": 4, "datum": "2025-07-01 "},
        {"site_id": 1, "seq": 2, "datum": "2025-07-02"},
    ])
    got = [(r.seq, r.replaced_by) for r in S.superseded_submissions(S.accepted_submissions(subs)).collect()]
    assert got == [(1, 4)]
    outcomes = {r.seq: r.outcome for r in S.submission_outcomes(subs).collect()}
    assert outcomes == {1: "superseded", 4: "applied", 2: "applied"}


def test_gauge_body_must_be_an_array(spark):
    body = '{"data":[["2026-03-01T00:00:00.000+01:00",1]]}'
    p = payloads(spark, [("gauge", 1, None, None, "12", T0, body), ("gauge", 1, None, None, "12", T0, f"[{body}]")])
    assert decode_gauge_readings(p).count() == 1


def test_nan_in_weather_body_becomes_null(spark):
    from canalcast.columns import WEATHER_FIELDS
    from canalcast.sources.payloads import decode_weather_daily

    daily = ",".join(f'"{f}":[NaN]' if f == "precipitation_sum" else f'"{f}":[1.0]' for f, _ in WEATHER_FIELDS)
    body = '{"daily":{"time":["2026-03-01"],' + daily + '},"hourly":{"time":["2026-03-01T00:00"],"precipitation":[NaN]}}'
    rows = decode_weather_daily(payloads(spark, [("weather", 1, None, None, None, T0, body)])).collect()
    assert len(rows) == 1
    assert rows[0].neerslag_mm is None and rows[0].neerslag_max_mm_per_uur is None and rows[0].regen_mm == 1.0
