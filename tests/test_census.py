"""Round-trip tests for the census readers, and map workflow tests on a four-region country."""

import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from cohortmap.__main__ import main
from cohortmap.errors import SourceError
from cohortmap.frames import create_small_dataframe
from cohortmap.operators import regions
from cohortmap.plans import census_indicators, census_map
from cohortmap.plans.census_map import MapSettings
from cohortmap.sources import boundaries, codebooks, microdata
from cohortmap.sources.boundaries import read_boundaries
from cohortmap.sources.census import CensusSource
from cohortmap.sources.files import read_files
from tests.support.census_files import (
    codebook,
    dbf,
    shp,
    shx,
    make_square_ring,
    variable,
)
from tests.support.compare import (
    assert_matches_sql,
    get_executed_plan,
    rows,
    session_setting,
    run_reference_query,
)

CODES_BY_REGION = {
    11: (12, 20, 20, 40, 70, 0),
    12: (12, 41, 42, 71, 99),
    21: (20, 20, 43, 43, 50, 72),
}
DBF_RECORDS = [
    ("Home", "011", "Łąka"),
    ("Home", " 12", ""),
    ("Home", "21", "c"),
    ("Home", "22", "d"),
    ("HOME", "x", "e"),
]
SHAPES = [
    [make_square_ring(0, 0, 3), make_square_ring(1, 1)],
    [make_square_ring(-4.5, 0.1)],
    None,
    [make_square_ring(5, 5)],
    [make_square_ring(9, 9)],
]


def write_files(folder: Path, files: dict[str, bytes | None]) -> str:
    for name, content in files.items():
        if content is not None:
            (folder / name).write_bytes(content)
    return str(folder)


def write_map_inputs(
    folder: Path, settings: str = "", **overrides: bytes | None
) -> str:
    """Write all map input files, overriding contents by file suffix, and return the settings file path."""
    contents = {
        "xml": codebook(
            variable("EDUCPL", 1, 2),
            variable("ENUTS2_2013", 3, 3),
            study="<titl>A count</titl>",
        ),
        "dat": "".join(
            f"{code:02}{region:3}\n"
            for region, codes in CODES_BY_REGION.items()
            for code in codes
        ).encode(),
        "shp": shp(SHAPES),
        "dbf": dbf(DBF_RECORDS),
        "toml": f'extracts = "."\nboundaries = "."\noutput = "out"\ncountry = "Home"\n{settings}'.encode(),
    }
    write_files(
        folder,
        {
            f"home.{suffix}": content
            for suffix, content in (contents | overrides).items()
        },
    )
    return f"{folder}/home.toml"


def test_choropleth_normalizes_over_all_counted_regions_and_rerun_overwrites(
    spark, tmp_path, caplog
):
    settings = write_map_inputs(tmp_path)
    assert main(["census", settings]) == 0
    assert "A count" in caplog.text and codebooks.NO_DESCRIPTION in caplog.text
    assert rows(
        census_map.run_census_map(spark, settings),
        "category",
        "region",
        "person_count",
        "norm_count",
    ) == [
        ("PRIMARY", 11, 3, 1.0),
        ("PRIMARY", 12, 1, 0.0),
        ("PRIMARY", 22, None, None),
        ("SECONDARY", 11, 1, 0.0),
        ("SECONDARY", 12, 2, 0.5),
        ("SECONDARY", 22, None, None),
        ("UNIVERSITY", 11, 1, None),
        ("UNIVERSITY", 12, 1, None),
        ("UNIVERSITY", 22, None, None),
    ]
    stored_rows = spark.read.parquet(f"{tmp_path}/out/choropleth").collect()
    assert len(stored_rows) == 9 and all(
        row.geometry == SHAPES[row.record_no - 1] for row in stored_rows
    )


def test_variables_report_is_not_truncated(spark, tmp_path):
    extra_variables = [variable(f"V{i}", 6 + i, 1) for i in range(1_498)]
    codebook_xml = codebook(
        variable("EDUCPL", 1, 2), variable("ENUTS2_2013", 3, 3), *extra_variables
    )
    census_map.run_census_map(spark, write_map_inputs(tmp_path, xml=codebook_xml))
    assert (
        spark.read.parquet(f"{tmp_path}/out/reports/variables")
        .select("variable")
        .distinct()
        .count()
        == 1_500
    )


def test_single_shapefile_and_gzipped_extract_are_decoded_in_multiple_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(microdata, "_GZIP_BYTES_PER_TASK", 10)
    records = [("Home", str(key), "é") for key in range(200)]
    shapes = [[make_square_ring(key, 0)] for key in range(200)]
    files = {
        "a.xml": codebook(variable("N", 1, 3)),
        "a.dat.gz": gzip.compress(b"123\n" * 100),
    }
    folder = write_files(
        tmp_path, files | {"a.shp": shp(shapes), "a.dbf": dbf(records, deleted=(77,))}
    )
    census = CensusSource.from_folders(spark, folder, folder)
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        chunked_df = read_boundaries(census.files, portion_bytes=1_000)
        for decoded_df in (chunked_df, census.microdata()):
            assert decoded_df.select(spark_partition_id()).distinct().count() > 1
        assert (
            chunked_df.orderBy("record_no").collect()
            == census.boundaries().orderBy("record_no").collect()
        )
    assert chunked_df.count() == 199 and rows(census.microdata(), "n") == [(123,)] * 100


@pytest.mark.parametrize("indexed", [True, False])
def test_oversized_shapefile_is_read_in_byte_ranges(spark, tmp_path, indexed):
    records = [("Home", str(key), "é") for key in range(200)]
    shapes = [[make_square_ring(key, 0)] * (key % 3) or None for key in range(200)]
    (folder := tmp_path / "Łąka 100%").mkdir()
    index = shx(shapes) if indexed else None
    settings = write_map_inputs(
        folder, shp=shp(shapes), shx=index, dbf=dbf(records, deleted=(77,))
    )
    with session_setting(spark, "spark.sql.sources.binaryFile.maxLength", "2000"):
        assert (
            census_map.ingest_boundaries(spark, str(folder))
            .select("record_no")
            .distinct()
            .count()
            == 199
        )
        choropleth_df = census_map.run_census_map(spark, settings)
        assert ("PRIMARY", 11, 3) in rows(
            choropleth_df, "category", "region", "person_count"
        )
        boundaries_df = boundaries.read_boundary_folder(
            spark, str(folder), portion_bytes=1_000
        )
        assert boundaries_df.select(spark_partition_id()).distinct().count() > 1
        expected = [(key + 1, str(key), shapes[key]) for key in range(200) if key != 76]
        assert rows(boundaries_df, "record_no", "region_key", "geometry") == expected


def test_rejects_mismatched_shx_index(spark, tmp_path):
    # The .shx index deliberately does not match the .shp file.
    folder = write_files(
        tmp_path,
        {
            "bad.shp": shp(SHAPES),
            "bad.shx": shx(SHAPES[:2]),
            "bad.dbf": dbf(DBF_RECORDS[:2]),
        },
    )
    with pytest.raises(Exception, match="bad: its .shx does not match"):
        census_map.ingest_boundaries(spark, folder)


def test_reads_shapefiles_from_hadoop_only_filesystem(spark, tmp_path):
    write_map_inputs(tmp_path)
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.maps.link./in", tmp_path.as_uri()
    )
    boundaries_df = boundaries.read_boundary_folder(spark, "viewfs://maps/in")
    assert rows(boundaries_df, "record_no", "geometry") == list(
        enumerate(SHAPES, start=1)
    )


def test_measure_is_configurable_and_empty_categories_are_omitted(spark, tmp_path):
    settings = write_map_inputs(
        tmp_path,
        'measure = { variable = "educpl", categories = { NONE = [0, 99], ODD = [5] } }',
    )
    choropleth_df = census_map.run_census_map(spark, settings)
    assert rows(choropleth_df, "category", "region", "person_count") == [
        ("NONE", 11, 1),
        ("NONE", 12, 1),
        ("NONE", 22, None),
    ]


def test_geojson_assigns_each_hole_to_smallest_enclosing_ring(spark, tmp_path):
    outer_ring = make_square_ring(0, 0, 9)
    nested_ring = make_square_ring(2, 2, 5)
    disjoint_ring = make_square_ring(20, 0)
    outer_hole = make_square_ring(1, 1, 7)[::-1]
    nested_hole = make_square_ring(3, 3)[::-1]
    touching_hole = [(9.0, 4.0), (8.5, 5.0), (8.5, 3.0), (9.0, 4.0)]
    shapes = [
        [
            nested_hole,
            outer_ring,
            disjoint_ring,
            outer_hole,
            nested_ring,
            touching_hole,
        ],
        *SHAPES[1:],
    ]
    census_map.run_census_map(
        spark, write_map_inputs(tmp_path, "geojson = true", shp=shp(shapes))
    )

    features = [
        json.loads(line)
        for (line,) in spark.read.text(f"{tmp_path}/out/geojson").collect()
    ]
    features_by_key = {
        (feature["properties"]["category"], feature["properties"]["region"]): feature
        for feature in features
    }
    polygons = [
        [nested_ring, nested_hole],
        [outer_ring, outer_hole, touching_hole],
        [disjoint_ring],
    ]
    assert features_by_key["PRIMARY", 11]["geometry"] == {
        "type": "MultiPolygon",
        "coordinates": [
            [[list(point) for point in reversed(ring)] for ring in polygon]
            for polygon in polygons
        ],
    }
    assert (
        len(features) == 9
        and features_by_key["PRIMARY", 22]["properties"]["person_count"] is None
    )


def test_sample_geojson_preserves_all_rows_and_points(spark, tiny):
    geojson_df = census_indicators.choropleth_geojson(spark, tiny)
    assert_matches_sql(geojson_df.drop("feature"), "education_choropleth", tiny)
    for point_count, feature in geojson_df.select("point_count", "feature").collect():
        polygons = json.loads(feature)["geometry"]["coordinates"]
        assert sum(len(ring) for polygon in polygons for ring in polygon) == point_count


@pytest.mark.parametrize("suffix", ["xml", "dat", "shp", "dbf"])
def test_reports_missing_input_before_writing_output(spark, tmp_path, suffix):
    with pytest.raises(SourceError, match=f"lacks home.{suffix}"):
        census_map.run_census_map(spark, write_map_inputs(tmp_path, **{suffix: None}))
    assert not (tmp_path / "out").exists()


def test_detects_missing_shapefile_from_orphaned_index(spark, tmp_path):
    (tmp_path / "north.shx").touch()
    with pytest.raises(SourceError, match="lacks north.dbf, north.shp"):
        census_map.run_census_map(spark, write_map_inputs(tmp_path))


@pytest.mark.parametrize(
    "content, words",
    [
        (
            codebook(variable("EDUCPL", 1, 2), structure="hierarchical"),
            "home is hierarchical",
        ),
        (codebook('<var name="EDUCPL"/>'), "EDUCPL of home has no location"),
        (codebook(variable("EDUCPL", 1, 2)), "has the variable ENUTS2_2013"),
    ],
    ids=["hierarchical", "no location", "no region"],
)
def test_rejects_incompatible_codebook(spark, tmp_path, content, words):
    with pytest.raises(SourceError, match=words):
        census_map.run_census_map(spark, write_map_inputs(tmp_path, xml=content))
    assert not (tmp_path / "out").exists()


def test_reports_invalid_key_in_selected_record_before_writing_output(spark, tmp_path):
    settings = write_map_inputs(
        tmp_path, dbf=dbf([DBF_RECORDS[0], ("Home", "1.5", ""), *DBF_RECORDS[2:]])
    )
    with pytest.raises(Exception, match="Record 2 of home has the key '1.5'"):
        census_map.run_census_map(spark, settings)
    assert not (tmp_path / "out").exists()


def test_example_settings_match_defaults(spark):
    example = MapSettings.load(
        spark, str(Path(__file__).parents[1] / "examples" / "census.toml")
    )
    assert example == MapSettings(
        example.extracts, example.boundaries, example.output, example.country
    )


def test_shapefile_round_trip_preserves_geometry(spark, tmp_path):
    files = {
        "a.1.shp": shp(SHAPES),
        "a.1.dbf": dbf(DBF_RECORDS, deleted=(4,), encoding="cp1250"),
        "a.1.cpg": b"1250",
        "blank.shp": shp([None]),
        "blank.dbf": dbf([("", "", "")]),
        "empty.shp": shp([]),
        "empty.dbf": dbf([]),
    }
    assert rows(
        census_map.ingest_boundaries(
            spark, write_files(tmp_path, files), f"{tmp_path}/out"
        )
    ) == [
        ("a.1", 1, 1, "Home", "011", "Łąka", 5, 0, 0, 3, 3),
        ("a.1", 1, 2, "Home", "011", "Łąka", 5, 1, 1, 2, 2),
        ("a.1", 2, 1, "Home", "12", None, 5, -4.5, 0.1, -3.5, 1.1),
        ("a.1", 3, 0, "Home", "21", "c", *[None] * 5),
        ("a.1", 5, 1, "HOME", "x", "e", 5, 9, 9, 10, 10),
        ("blank", 1, 0, *[None] * 8),
    ]
    stored_df = spark.read.parquet(f"{tmp_path}/out/boundaries").filter(
        "file_stem = 'a.1'"
    )
    assert rows(stored_df, "record_no", "geometry") == [
        (record_no, SHAPES[record_no - 1]) for record_no in (1, 2, 3, 5)
    ]


# These files are deliberately malformed.
@pytest.mark.parametrize(
    "main_file, attributes, words",
    [
        (shp(SHAPES), None, "bad.shp has no bad.dbf"),
        (
            shp(SHAPES, shape_type=3),
            dbf(DBF_RECORDS),
            "bad.shp holds a shape of type 3",
        ),
        (shp(SHAPES[:2]), dbf(DBF_RECORDS), "bad.shp has 2 records"),
        (shp(SHAPES)[:-9], dbf(DBF_RECORDS), "Cannot read shapefile bad"),
    ],
    ids=["no attributes", "lines", "too few shapes", "cut off"],
)
def test_reports_malformed_shapefile(spark, tmp_path, main_file, attributes, words):
    with pytest.raises(Exception, match=words):
        census_map.ingest_boundaries(
            spark, write_files(tmp_path, {"bad.shp": main_file, "bad.dbf": attributes})
        )


def test_extracts_use_their_own_layout_and_only_malformed_fields_become_null(
    spark, tmp_path
):
    # Synthetic edge cases: padded, blank, asterisk, signed, truncated, empty and non-ASCII values.
    old_lines = [
        "007 Ab 0125",
        " -7    -  5 x",
        "1*2abcd  +5",
        "1.0 a b12",
        "  3\ta  \t125",
        "   ",
        "",
        "009Łódź0200",
    ]
    old_variables = [
        variable("AGE", 1, 3, inner="<txt>Years lived</txt>"),
        variable("TOWN", 4, 4, "character"),
        variable("WEIGHT", 8, 4, attributes='dcml="2"'),
    ]
    files = {
        "old.xml": codebook(*old_variables),
        "old.dat": "".join(f"{line}\r\n" for line in old_lines).encode(),
        "new.xml": codebook(
            variable("WEIGHT", 1, 2, attributes='dcml="1"'), variable("AGE", 3, 2)
        ),
        "new.dat.gz": gzip.compress(b"1599\n1599\n"),
    }
    microdata_df = census_map.load_microdata(spark, write_files(tmp_path, files))
    assert rows(microdata_df, "extract_name", "age", "town", "weight") == [
        *[("new", 99, None, 1.5)] * 2,
        *[("old", None, None, None)] * 2,
        ("old", None, "a b", None),
        ("old", None, "abcd", None),
        ("old", -7, None, None),
        ("old", 3, "\ta", None),
        ("old", 7, "Ab", 1.25),
        ("old", 9, "Łódź", 2.0),
    ]
    assert microdata_df.select("line_id").distinct().count() == 10
    assert microdata_df.schema["age"].metadata["description"] == "Years lived"
    assert (
        microdata_df.schema["town"].metadata["description"] == codebooks.NO_DESCRIPTION
    )
    assert "Exchange" not in get_executed_plan(
        microdata_df
    ) and "Python" not in get_executed_plan(microdata_df)


def test_decodes_extract_with_hundreds_of_variables(spark, tmp_path):
    variable_count = 300
    files = {
        "wide.xml": codebook(
            *[variable(f"V{i}", 1 + 3 * i, 3) for i in range(variable_count)]
        ),
        "wide.dat": "".join(f"{i:03}" for i in range(variable_count)).encode(),
    }
    microdata_df = census_map.load_microdata(spark, write_files(tmp_path, files))
    assert rows(microdata_df.drop("line_id", "extract_name")) == [
        tuple(range(variable_count))
    ]


def test_reports_extract_without_codebook(spark, tiny):
    lines_df = create_small_dataframe(
        spark,
        [(1, "stray", "2011")],
        "line_id bigint, extract_name string, line_text string",
    )
    with pytest.raises(Exception, match="Extract stray has no codebook"):
        CensusSource(lines_df, CensusSource.from_tables(spark, tiny).files).microdata(
            ["YEAR"]
        ).collect()


def test_codebook_text_is_decoded_and_stripped(spark, tmp_path):
    category = "<catgry><catValu>007</catValu><labl> Under &lt; 15 </labl></catgry>"
    content = codebook(
        variable(
            "A",
            1,
            3,
            inner=f"{category}<labl>\n Rooms &amp; é </labl><txt><![CDATA[ a <b>\n c ]]></txt>",
        ),
        variable("B", 4, 1, "character", inner=f"{category}<txt> \n</txt>"),
        study="<a><b><prodDate>2020-01-02</prodDate></b></a><titl> </titl><notes> x &amp; <![CDATA[<y>]]>\nz </notes>",
    )
    files_df = read_files(spark, write_files(tmp_path, {"one.xml": content}))
    assert rows(codebooks.codebook_variables(files_df)) == [
        ("one", "A", 1, 3, 0, "numeric", "Rooms & é", "a <b>\n c"),
        ("one", "B", 4, 1, 0, "character", None, codebooks.NO_DESCRIPTION),
    ]
    assert (
        rows(codebooks.parse_codebook_categories(files_df), "code", "label")
        == [(7, "Under < 15")] * 2
    )
    assert rows(codebooks.dataset_metadata(files_df)) == [
        ("one", "notes", "x & <y>\nz"),
        ("one", "prodDate", "2020-01-02"),
    ]


def test_sample_files_match_reference_sql(spark, tiny, tmp_path):
    files = pq.read_table(f"{tiny}/census_file.parquet").to_pydict()
    folder = write_files(tmp_path, dict(zip(files["file_name"], files["file_bytes"])))
    assert_matches_sql(
        census_map.codebook_variables(spark, folder), "codebook_variables", tiny
    )
    variables = list(run_reference_query("census_microdata", tiny).columns[2:])
    assert_matches_sql(
        CensusSource.from_tables(spark, tiny).microdata(variables),
        "census_microdata",
        tiny,
    )
    records_df = (
        census_map.ingest_boundaries(spark, folder)
        .groupBy("file_stem", "record_no", "country", "region_key", "region_name")
        .agg({"ring_no": "max", "point_count": "sum"})
        .selectExpr(
            "*",
            "nullif(`max(ring_no)`, 0) AS ring_count",
            "int(`sum(point_count)`) AS point_count",
        )
    )
    assert_matches_sql(
        records_df.drop("max(ring_no)", "sum(point_count)"), "boundary_records", tiny
    )


def test_share_is_zero_for_missing_category_and_null_for_missing_year(spark):
    shares = [
        (2011, 1, "A", 1.0),
        (2021, 1, "A", 0.25),
        (2021, 1, "B", 0.75),
        (2021, 2, "B", 1.0),
        (2001, 3, "A", 1.0),
    ]
    shares_df = create_small_dataframe(
        spark, shares, "year bigint, region bigint, category string, share double"
    )
    assert rows(regions.share_change(shares_df, "AB", 2011, 2021)) == [
        (1, "A", 1.0, 0.25, -0.75),
        (1, "B", 0.0, 0.75, 0.75),
        (2, "A", None, 0.0, None),
        (2, "B", None, 1.0, None),
    ]
