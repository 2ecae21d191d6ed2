"""Test landing folder reads: delivery discovery, file names, schema drift and the zone CSV."""

import pytest
from pyspark.sql.types import StructField, StructType

from tests import rows
from tests.comparison import assert_same_rows, collect_tuples
from tripmart import schemas
from tripmart.jobs.bronze import run_bronze
from tripmart.sources.drift import read_drifting_trips
from tripmart.sources.landing import Landing


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing 100% [é]"


@pytest.fixture
def landing(spark, folder):
    return Landing(spark, str(folder))


def deliver_variant(folder, file_name, rename_column=str, **overrides):
    """Write a single-trip delivery. Each override sets a column's (type, value), or drops the column if None."""
    columns = {
        field.name: (field.dataType, rows.make_trip()[field.name])
        for field in schemas.DELIVERED_TRIPS
    } | overrides
    columns = {rename_column(column): spec for column, spec in columns.items() if spec}
    schema = StructType(
        [StructField(column, data_type) for column, (data_type, _) in columns.items()]
    )
    rows.deliver(
        folder,
        file_name,
        [{column: value for column, (_, value) in columns.items()}],
        schema,
    )


def test_reads_file_and_directory_deliveries_and_skips_tmp_paths(folder, landing):
    names = ["a b+c%20.parquet", "k=v.parquet", "ü[1].parquet"]
    for name in [*names, "half.parquet.tmp"]:
        rows.deliver(folder, name, [rows.make_trip()])
    for part in ("0", "1"):
        rows.deliver(folder / "parts.parquet", part, [rows.make_trip()])
        rows.deliver(folder / "copying.tmp", f"{part}.parquet", [rows.make_trip()])
    assert_same_rows(
        landing.read_trips().select("source_file"),
        [(name,) for name in names + ["parts.parquet"] * 2],
    )


def test_missing_landing_folder_raises(landing):
    with pytest.raises(FileNotFoundError):
        landing.read_trips()


def test_accepts_different_column_casing_and_integer_widths(folder, landing):
    deliver_variant(
        folder,
        "a.parquet",
        str.title,
        vendorid=(schemas.INT, 1),
        passenger_count=(schemas.BIGINT, 1),
    )
    trips_df = landing.read_trips()
    assert trips_df.schema.toNullable() == schemas.RAW_TRIPS
    assert collect_tuples(trips_df) == [tuple(rows.make_trip().values())]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"tip_amount": None}, "'tip_amount' is missing"),
        ({"extra": (schemas.STRING, "1")}, "'extra' is string"),
    ],
)
def test_missing_column_or_type_mismatch_fails_before_reading_rows(
    folder, landing, change, complaint
):
    deliver_variant(folder, "a.parquet", **change)
    with pytest.raises(schemas.SchemaError, match=complaint):
        landing.read_trips()


@pytest.mark.parametrize(
    "change",
    [{"fare_amount": None}, {"fare_amount": None, "fare": (schemas.DOUBLE, 12.0)}],
)
def test_schema_error_identifies_later_delivery_with_missing_or_renamed_column(
    folder, landing, lake, change
):
    rows.deliver_zones(folder)
    deliver_variant(folder, "a.parquet")
    deliver_variant(folder, "b.parquet", **change)
    with pytest.raises(
        schemas.SchemaError, match="b.parquet.*'fare_amount' is missing"
    ):
        run_bronze(lake, landing)
    assert not lake.bronze_trips.exists() and not lake.bronze_zones.exists()


def test_preserves_column_added_in_later_delivery(folder, landing):
    deliver_variant(folder, "a.parquet")
    deliver_variant(folder, "b.parquet", note=(schemas.STRING, "new"))
    assert dict(collect_tuples(landing.read_trips().select("source_file", "note"))) == {
        "a.parquet": None,
        "b.parquet": "new",
    }


def test_delivery_hidden_from_spark_raises_with_file_name(folder, landing):
    deliver_variant(folder, "a.parquet")
    deliver_variant(folder, "_b.parquet")
    for read in (landing.read_trips, lambda: landing.stream(schemas.DELIVERED_TRIPS)):
        with pytest.raises(ValueError, match="_b.parquet"):
            read()


def test_schema_drift_resolves_to_unified_schema(folder, landing):
    deliver_variant(folder, "a.parquet")
    deliver_variant(
        folder,
        "b.parquet",
        str.upper,
        passenger_count=(schemas.DOUBLE, 2.0),
        note=(schemas.STRING, "x"),
    )
    deliver_variant(
        folder,
        "c.parquet",
        airport_fee=None,
        passenger_count=(schemas.STRING, "3"),
        note=(schemas.INT, 7),
    )
    trips_df = read_drifting_trips(landing)
    assert trips_df.schema.toNullable() == StructType(
        [*schemas.RAW_TRIPS, StructField("note", schemas.STRING)]
    )
    assert sorted(
        collect_tuples(
            trips_df.select("source_file", "passenger_count", "airport_fee", "note")
        )
    ) == [
        ("a.parquet", 1, 0.0, None),
        ("b.parquet", 2, 0.0, "x"),
        ("c.parquet", 3, None, "7"),
    ]


@pytest.mark.parametrize(
    "passengers",
    [
        (schemas.DOUBLE, 1.5),
        (schemas.DOUBLE, float("nan")),
        (schemas.BIGINT, 2**40),
        (schemas.STRING, "two"),
    ],
)
def test_lossy_cast_raises_with_file_and_column_name(folder, landing, passengers):
    deliver_variant(folder, "fine.parquet", passenger_count=(passengers[0], None))
    deliver_variant(folder, "odd one.parquet", passenger_count=passengers)
    with pytest.raises(
        Exception,
        match="odd one.parquet: column 'passenger_count' can't be stored as int",
    ):
        read_drifting_trips(landing).collect()


def test_rejects_numeric_to_timestamp_cast(folder, landing):
    deliver_variant(
        folder, "a.parquet", tpep_pickup_datetime=(schemas.BIGINT, 1_705_312_800)
    )
    with pytest.raises(
        schemas.SchemaError, match="a.parquet: column 'tpep_pickup_datetime'"
    ):
        read_drifting_trips(landing)


def test_bronze_schema_evolution_is_opt_in(folder, landing, lake):
    rows.deliver_zones(folder)
    deliver_variant(folder, "a.parquet")
    run_bronze(lake, landing, "append", rows.run(1), only_new=True)
    deliver_variant(folder, "b.parquet", note=(schemas.STRING, "v2"))
    with pytest.raises(schemas.SchemaError, match="'note' is not in the table"):
        run_bronze(lake, landing, "append", rows.run(2), only_new=True)
    run_bronze(lake, landing, "append", rows.run(2), only_new=True, evolve=True)
    deliver_variant(folder, "c.parquet")
    run_bronze(lake, landing, "append", rows.run(3), only_new=True, evolve=True)
    notes = dict(collect_tuples(lake.bronze_trips.read().select("source_file", "note")))
    assert notes == {"a.parquet": None, "b.parquet": "v2", "c.parquet": None}


def write_zones(folder, text):
    folder.mkdir()
    (folder / "zone_lookup.csv").write_bytes(text.encode())


def test_numeric_zone_names_are_read_as_strings(folder, landing):
    write_zones(
        folder,
        'Zone,LocationID,service_zone,Borough\r\n007,1,"",N/A\r\n1e3,2,"a ""b"", c", x \r\n',
    )
    assert collect_tuples(landing.read_zones()) == [
        (1, "N/A", "007", None, "zone_lookup.csv"),
        (2, " x ", "1e3", 'a "b", c', "zone_lookup.csv"),
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("LocationID,Borough,Zone\n1,a,b\n", "'service_zone' is missing"),
        (
            "LocationID,Borough,Zone,service_zone\none,a,b,c\n",
            "no whole number as locationid: one",
        ),
    ],
)
def test_malformed_zone_csv_raises(folder, landing, text, complaint):
    write_zones(folder, text)
    with pytest.raises(Exception, match=complaint):
        landing.read_zones().collect()
