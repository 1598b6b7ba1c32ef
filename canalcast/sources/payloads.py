"""Decoders for landed provider responses.

Responses land as raw text in a ``payloads`` table (source, site_id, station,
parameter, ts_id, fetched_at, body). Each decoder parses bodies in parallel
with ``from_json`` against a narrow schema (only the fields it uses), checks
the shape, and explodes the parallel arrays into rows with ``arrays_zip``.
A malformed, empty or cut-off body simply yields no rows, so one bad response
never stops other sites or series; ``classify_payloads`` reports why.

Every decoded row keeps ``fetched_at`` and a ``body_key`` (a 64-bit hash of
the body text). "Earliest fetch wins" selections order by
``(fetched_at, body_key)``: identical re-landed bodies share a key, so the
choice between them cannot change any value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canalcast.columns import FORECAST_FIELDS, PEAK_COLUMN, WEATHER_FIELDS
from canalcast.functions import (
    compass_label,
    forecast_sunshine_hours,
    nan_to_null,
    parse_number,
    sunshine_hours,
    wall_clock_timestamp,
    whole_number_int,
)

_WEATHER_DAILY = ",".join(f"{f}:array<double>" for f, _ in WEATHER_FIELDS)
WEATHER_SCHEMA = (
    f"struct<daily:struct<time:array<string>,{_WEATHER_DAILY}>,"
    "hourly:struct<time:array<string>,precipitation:array<double>>>"
)
_FORECAST_DAILY = ",".join(f"{f}:array<double>" for f in FORECAST_FIELDS)
FORECAST_SCHEMA = f"struct<daily:struct<time:array<string>,{_FORECAST_DAILY}>>"
CATALOG_SCHEMA = "array<array<string>>"
SERIES_SCHEMA = "struct<data:array<array<string>>>"
GAUGE_SCHEMA = f"array<{SERIES_SCHEMA}>"
BODY_SCHEMAS = {"weather": WEATHER_SCHEMA, "forecast": FORECAST_SCHEMA, "catalog": CATALOG_SCHEMA}

# The next number outside quotes, after any quoted texts and other signs before it.
_BARE_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-])"
)


def parse_body(body: Column, schema: str) -> Column:
    """A response body parsed by ``schema``; null unless the body is one valid JSON value.

    from_json alone stops after the first value and ignores what follows. Here the body
    is followed by an end mark, which is only read if nothing else comes before it.
    The parsed value is filtered as an array of one, so that naming it several times
    doesn't parse the body several times.
    """
    whole = F.concat(F.lit('{"v":['), body, F.lit('],"end":1}'))
    parsed = F.from_json(whole, f"struct<v:array<{schema}>,end:int>", {"allowSingleQuotes": "false"})
    complete = F.filter(F.array(parsed), lambda p: (p["end"] == 1) & (F.size(p["v"]) == 1))
    return F.get(complete, 0)["v"][0]


def parse_gauge_body(body: Column) -> Column:
    """The first element of a gauge response, parsed; later elements may be anything."""
    elements = parse_body(body, "array<string>")
    alone = F.from_json(F.get(elements, 0), SERIES_SCHEMA)
    is_array = F.ltrim(body).startswith("[")  # from_json also takes a bare object as an array of one
    return F.when(is_array, F.coalesce(F.get(parse_body(body, GAUGE_SCHEMA), 0), alone))


def explode_rows(df: DataFrame, keep: list[str], array: Column) -> DataFrame:
    """One row per element of ``array`` with its 0-based ``pos`` and value ``col``.

    Uses the outer generator and drops the placeholder row of a null or empty
    array afterwards. A plain generator would make Spark infer a
    ``size(array) > 0`` filter and push it below the projection, where it
    parses every body again.
    """
    rows = df.select(*keep, F.posexplode_outer(array))
    return rows.where(F.col("pos").isNotNull())


def body_key(payloads: DataFrame) -> Column:
    """Compact identity of a response body, used to break fetch-time ties."""
    return F.col("body_key") if "body_key" in payloads.columns else F.xxhash64("body").alias("body_key")


def rank_texts(payloads: DataFrame) -> DataFrame:
    """The payloads with ``body_key`` as the rank of their text among those of the same fetch.

    Equal fetch times then go to the smaller text. This sends each response to another task
    once, which also spreads their parsing.
    """
    same_fetch = Window.partitionBy("source", "site_id", "station", "parameter", "ts_id", "fetched_at").orderBy("body")
    return payloads.withColumn("body_key", F.dense_rank().over(same_fetch).cast("long"))


def parsed_column(payloads: DataFrame, source: str) -> Column:
    """The parsed bodies of one source: those of ``parse_responses``, else parsed here."""
    if f"parsed_{source}" in payloads.columns:
        return F.col(f"parsed_{source}")
    return parse_gauge_body(F.col("body")) if source == "gauge" else parse_body(F.col("body"), BODY_SCHEMAS[source])


def _same_length(arrays: list[Column], n: Column) -> Column:
    cond = F.lit(True)
    for a in arrays:
        cond = cond & a.isNotNull() & (F.size(a) == n)
    return cond


def weather_shape(parsed: Column) -> tuple[Column, Column]:
    """(usable, ragged) flags of a parsed weather body.

    Usable: daily.time is non-empty, all 13 daily measure arrays are present
    and as long as it, and hourly.time and hourly.precipitation are present
    and equally long. Ragged: everything is present but some length differs.
    """
    daily = parsed["daily"]
    n = F.size(daily["time"])
    measures = [daily[f] for f, _ in WEATHER_FIELDS]
    hourly_time, hourly_rain = parsed["hourly"]["time"], parsed["hourly"]["precipitation"]
    present = daily["time"].isNotNull() & (n > 0)
    for a in measures + [hourly_time, hourly_rain]:
        present = present & a.isNotNull()
    equal = _same_length(measures, n) & (F.size(hourly_time) == F.size(hourly_rain))
    return present & equal, present & ~equal


def forecast_shape(parsed: Column) -> tuple[Column, Column]:
    """(usable, ragged) flags of a parsed forecast body (11 arrays as long as daily.time)."""
    daily = parsed["daily"]
    n = F.size(daily["time"])
    arrays = [daily[f] for f in FORECAST_FIELDS]
    present = daily["time"].isNotNull() & (n > 0)
    for a in arrays:
        present = present & a.isNotNull()
    return present & _same_length(arrays, n), present & ~_same_length(arrays, n)


def _parsed_weather(payloads: DataFrame) -> DataFrame:
    """Weather payload rows with the parsed body ``j`` and a ``usable`` flag."""
    known = "status" in payloads.columns
    w = payloads.where(F.col("source") == "weather").select(
        "site_id", "fetched_at", body_key(payloads), parsed_column(payloads, "weather").alias("j"),
        *([(F.col("status") == "ok").alias("usable")] if known else []),
    )
    return w.withColumn("usable", F.col("usable") if known else weather_shape(F.col("j"))[0])


def _days_with_peaks(weather: DataFrame, days: Column) -> DataFrame:
    """Days of parsed weather bodies with ``peak``, the largest hourly rain on their date.

    Days and hours of a response are exploded together, so its body is parsed once, and
    grouped by date. All rows of a response are in one task, which reduces them to one for
    each date before anything is shuffled.
    """
    day_type = "struct<time:string," + ",".join(f"{c}:double" for _, c in WEATHER_FIELDS) + ">"
    hourly = F.arrays_zip(F.col("j.hourly.time").alias("t"), F.col("j.hourly.precipitation").alias("p"))
    no_day, no_hour = F.lit(None).cast(day_type).alias("day"), F.lit(None).cast("struct<t:string,p:double>").alias("hour")
    entries = F.concat(
        F.transform(days, lambda d: F.struct(d.cast(day_type).alias("day"), no_hour)),
        F.transform(hourly, lambda h: F.struct(no_day, h.alias("hour"))),
    )
    response = ["site_id", "fetched_at", "body_key", "response"]
    rows = explode_rows(
        weather.withColumn("response", F.monotonically_increasing_id()), response, F.when(F.col("usable"), entries)
    )
    hour_date = F.to_date(wall_clock_timestamp(F.col("col.hour.t")))
    date = F.when(F.col("col.day").isNotNull(), F.col("col.day.time").try_cast("date")).otherwise(hour_date)
    dates = rows.groupBy(*response, date.alias("date")).agg(
        F.collect_list("col.day").alias("days"), F.max(nan_to_null(F.col("col.hour.p"))).alias("peak")
    )
    peak = F.when(F.col("date").isNotNull(), F.col("peak")).alias("peak")
    return dates.select("site_id", "fetched_at", "body_key", peak, F.inline("days"))


def decode_weather_daily(payloads: DataFrame, peaks: bool = True) -> DataFrame:
    """One row per usable weather payload row and day, with published column names.

    Columns: site_id, fetched_at, body_key, datum, the 13 daily measures (sunshine
    in hours with two decimals, zero staying 0.0), sunshine_s (raw seconds) and, with
    ``peaks``, neerslag_max_mm_per_uur, the largest hourly rain of the same payload on
    that date (null if it has none). Peaks cost an aggregation; leave them out where they
    aren't used. A payload landed twice gives its days twice.
    """
    w = _parsed_weather(payloads)
    daily = F.col("j.daily")
    days = F.arrays_zip(daily["time"].alias("time"), *[daily[f].alias(c) for f, c in WEATHER_FIELDS])
    if peaks:
        rows = _days_with_peaks(w, days)
    else:
        exploded = explode_rows(w, ["site_id", "fetched_at", "body_key"], F.when(F.col("usable"), days))
        rows = exploded.select("site_id", "fetched_at", "body_key", "col.*")
    out = [
        "site_id",
        "fetched_at",
        "body_key",
        F.col("time").try_cast("date").alias("datum"),
    ]
    for _, c in WEATHER_FIELDS:
        if c == "zonneschijn_uur":
            out.append(sunshine_hours(F.col(c)).alias(c))
        else:
            out.append(nan_to_null(F.col(c)).alias(c))
    out.append(nan_to_null(F.col("zonneschijn_uur")).alias("sunshine_s"))
    if peaks:
        out.append(F.col("peak").alias(PEAK_COLUMN))
    return rows.select(*out)


def decode_weather_hourly(payloads: DataFrame) -> DataFrame:
    """One row per usable weather payload row and hour: local time, date and rain.

    Columns: site_id, fetched_at, body_key, datum_uur (TIMESTAMP_NTZ, the local
    wall-clock hour), datum, neerslag_mm_uur.
    """
    w = _parsed_weather(payloads)
    hourly = F.col("j.hourly")
    zipped = F.arrays_zip(hourly["time"].alias("t"), hourly["precipitation"].alias("p"))
    rows = explode_rows(w, ["site_id", "fetched_at", "body_key"], F.when(F.col("usable"), zipped)).select(
        "site_id", "fetched_at", "body_key", "col.t", "col.p"
    )
    hour = wall_clock_timestamp(F.col("t"))
    return rows.select(
        "site_id",
        "fetched_at",
        "body_key",
        hour.alias("datum_uur"),
        F.to_date(hour).alias("datum"),
        nan_to_null(F.col("p")).alias("neerslag_mm_uur"),
    )


def decode_supplied_hours(payloads: DataFrame) -> DataFrame:
    """Hourly rain of the days that a usable weather payload row gives daily values for.

    Columns: site_id, fetched_at, body_key, datum, datum_uur, neerslag_mm_uur. Each of its
    days also comes once without an hour, so that a day without hours isn't overlooked when
    one payload is chosen for each day.
    """
    w = _parsed_weather(payloads)
    days = F.array_distinct(F.transform("j.daily.time", lambda t: t.try_cast("date")))
    w = w.select("site_id", "fetched_at", "body_key", "usable", "j.hourly", days.alias("days"))
    hours = F.arrays_zip(F.col("hourly.time").alias("t"), F.col("hourly.precipitation").alias("p"))
    no_hour = F.struct(F.lit(None).cast("string").alias("t"), F.lit(None).cast("double").alias("p"))
    entries = F.concat(
        F.transform(hours, lambda h: F.struct(F.lit(None).cast("date").alias("day"), h.alias("hour"))),
        F.transform("days", lambda d: F.struct(d.alias("day"), no_hour.alias("hour"))),
    )
    rows = explode_rows(w, ["site_id", "fetched_at", "body_key", "days"], F.when(F.col("usable"), entries))
    hour = wall_clock_timestamp(F.col("col.hour.t"))
    dated = rows.select(
        "site_id", "fetched_at", "body_key", "days", F.coalesce("col.day", F.to_date(hour)).alias("datum"),
        hour.alias("datum_uur"), nan_to_null(F.col("col.hour.p")).alias("neerslag_mm_uur"),
    )
    return dated.where(F.array_contains("days", F.col("datum"))).drop("days")


def decode_forecast(payloads: DataFrame) -> DataFrame:
    """One record per usable forecast payload row and 0-based day position.

    Columns: site_id, fetched_at, body_key, pos, datum, the published forecast
    columns (compass label of the direction, sunshine hours with one decimal
    and zero as null, integer weather code) and sunshine_s, the raw seconds.
    """
    f = payloads.where(F.col("source") == "forecast").select(
        "site_id", "fetched_at", body_key(payloads), parsed_column(payloads, "forecast").alias("j")
    )
    usable, _ = forecast_shape(F.col("j"))
    daily = F.col("j.daily")
    zipped = F.arrays_zip(daily["time"].alias("time"), *[daily[x].alias(x) for x in FORECAST_FIELDS])
    rows = explode_rows(f, ["site_id", "fetched_at", "body_key"], F.when(usable, zipped))
    def v(name: str) -> Column:
        return nan_to_null(F.col("col")[name])

    return rows.select(
        "site_id",
        "fetched_at",
        "body_key",
        F.col("pos").cast("int").alias("pos"),
        F.col("col")["time"].try_cast("date").alias("datum"),
        v("temperature_2m_max").alias("temp_max_c"),
        v("temperature_2m_min").alias("temp_min_c"),
        v("temperature_2m_mean").alias("temp_gemiddeld_c"),
        v("precipitation_sum").alias("neerslag_mm"),
        v("precipitation_probability_max").alias("neerslag_kans_pct"),
        v("windspeed_10m_max").alias("windsnelheid_max_kmh"),
        compass_label(v("winddirection_10m_dominant")).alias("windrichting_naam"),
        v("uv_index_max").alias("uv_index_max"),
        forecast_sunshine_hours(v("sunshine_duration")).alias("zonneschijn_uur"),
        v("cloudcover_mean").alias("bewolking_pct"),
        whole_number_int(v("weathercode")).alias("weathercode"),
        v("sunshine_duration").alias("sunshine_s"),
    )


def decode_catalog(payloads: DataFrame) -> DataFrame:
    """Series ids offered by catalogue responses, one row per listed series.

    A catalogue body is an array of arrays whose element 0 is a header; every
    later element (pos >= 1) lists a series whose first cell is its id.
    Columns: site_id, station, parameter, fetched_at, pos, ts_id.
    """
    c = payloads.where(F.col("source") == "catalog").select(
        "site_id", "station", "parameter", "fetched_at", parsed_column(payloads, "catalog").alias("j")
    )
    rows = explode_rows(c, ["site_id", "station", "parameter", "fetched_at"], F.col("j"))
    return rows.where(F.col("pos") >= 1).select(
        "site_id",
        "station",
        "parameter",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        F.get(F.col("col"), 0).alias("ts_id"),
    )


def decode_gauge_pairs(payloads: DataFrame, as_written: bool = False) -> DataFrame:
    """Raw [time, value] pairs of the first series object of each gauge response.

    Columns: site_id, ts_id, fetched_at, body_key, ts_text, raw (the value as
    text: a number, a string without quotes, or null). With ``as_written``, numbers
    keep their written form, such as 1.10 or 1e3, which costs a second pass over the body.
    """
    quoted = parse_gauge_body(F.regexp_replace("body", _BARE_NUMBER, '$1"$2"')) if as_written else parsed_column(payloads, "gauge")
    g = payloads.where(F.col("source") == "gauge").select(
        "site_id", "ts_id", "fetched_at", body_key(payloads), quoted.alias("j")
    )
    data = F.col("j.data")
    pairs = explode_rows(g, ["site_id", "ts_id", "fetched_at", "body_key"], data).withColumnRenamed("col", "pair")
    return pairs.select(
        "site_id",
        "ts_id",
        "fetched_at",
        "body_key",
        F.get(F.col("pair"), 0).alias("ts_text"),
        F.get(F.col("pair"), 1).alias("raw"),
    )


def decode_gauge_readings(payloads: DataFrame) -> DataFrame:
    """One reading per row with wall-clock time, local date and numeric value.

    The UTC offset is dropped so every reading keeps the date written in it.
    Pairs whose time does not parse are dropped; values that are not numbers
    (null, 'n/a', 'NaN') are null. Columns: site_id, ts_id, fetched_at,
    body_key, datum_uur, datum, waarde. The values read from a pair pass through a
    generator, so that the filter on its time doesn't read them again.
    """
    pairs = decode_gauge_pairs(payloads)
    values = F.struct(wall_clock_timestamp(F.col("ts_text")).alias("datum_uur"), parse_number(F.col("raw")).alias("waarde"))
    keys = ["site_id", "ts_id", "fetched_at", "body_key"]
    readings = pairs.select(*keys, F.inline(F.array(values))).where(F.col("datum_uur").isNotNull())
    return readings.select(*keys, "datum_uur", F.to_date("datum_uur").alias("datum"), "waarde")


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Status of every landed response, duplicates included (see ``parse_responses``)."""
    return parse_responses(payloads).select("site_id", "source", "station", "parameter", "ts_id", "fetched_at", "status")


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Landed responses with their status and parsed body, which all decoders can read.

    Adds body_key, status and parsed_weather, parsed_forecast, parsed_catalog and
    parsed_gauge (null but for the row's own source).

    'unparsable' when the body is not JSON at all (empty or cut-off text).
    weather/forecast: 'ok' when usable, 'ragged' when all arrays are present
    but their lengths differ, else 'bad_shape'. catalog: 'ok' for an array of
    arrays with two or more elements, 'not_found' for the header alone, else
    'bad_shape'. gauge: 'ok' when the first element holds at least one pair,
    'empty' for [] or a first object without (or with empty) data, else
    'bad_shape'.

    Each row is parsed once, with the schema of its own source; the generic
    JSON validity parse runs only for rows already known to be unusable.
    """
    body = F.col("body")
    source = F.col("source")
    sources = ["weather", "forecast", "catalog", "gauge"]
    parsed = payloads.withColumn("body_key", body_key(payloads)).select(
        "*", *(F.when(source == s, parsed_column(payloads, s)).alias(f"parsed_{s}") for s in sources)
    )
    # As in parse_body: an end mark shows that the body is one whole JSON value.
    value = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"end"]')))

    def kind(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(value, path, "variant"))

    valid = F.coalesce(F.try_variant_get(value, "$[1]", "string") == "end", F.lit(False))
    rejected = F.when(~valid, "unparsable").otherwise("bad_shape")
    no_elements = kind("$[0]").startswith("ARRAY") & kind("$[0][0]").isNull()
    no_data = kind("$[0][0]").startswith("OBJECT") & (
        F.coalesce(kind("$[0][0].data"), F.lit("VOID")).isin("VOID", "ARRAY<VOID>")
        & F.try_variant_get(value, "$[0][0].data[0]", "variant").isNull()
    )
    w_ok, w_ragged = weather_shape(F.col("parsed_weather"))
    f_ok, f_ragged = forecast_shape(F.col("parsed_forecast"))
    cat = F.col("parsed_catalog")

    status = (
        F.when(source == "weather",
               F.when(w_ok, "ok").when(w_ragged, "ragged").otherwise(rejected))
        .when(source == "forecast",
              F.when(f_ok, "ok").when(f_ragged, "ragged").otherwise(rejected))
        .when(source == "catalog",
              F.when(cat.isNull(), rejected)
              .when(F.size(cat) >= 2, "ok")
              .when(F.size(cat) == 1, "not_found")
              .otherwise("bad_shape"))
        .when(source == "gauge",
              F.when(F.size("parsed_gauge.data") > 0, "ok")
              .when(valid & (no_elements | no_data), "empty")
              .otherwise(rejected))
        .otherwise(rejected)
    )
    return parsed.withColumn("status", status)
