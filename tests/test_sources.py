import gzip
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tablelab import workspace
from tablelab.profiles.records import COLUMNS
from tablelab.sources import large_csv, tables, task_files
from tablelab.sources.archive import read_archive, restore_dump, unpack
from tablelab.sources.csv import read_csv, read_records, stream_records, write_csv
from tablelab.sources.dialect import Dialect
from tablelab.sources.inference import InferredSchema, read_with_inferred_types
from tablelab.sources.tables import run_sql, write_table
from tablelab.streaming.sinks import ParquetSink
from tablelab.streaming.sources import build_stream_reader
from tests.support import assert_same_rows


def edge_case_strings():
    # Synthetic strings built from characters that commonly break CSV parsers.
    rng = random.Random(9)
    tokens = [
        '"',
        '""',
        ",",
        ";",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "\0",
        "#",
        "a",
        "😀",
        "\\N",
    ]
    random_strings = [
        "".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3000)
    ]
    return [None, "", "NA", *random_strings]


@pytest.mark.parametrize("dialect", [Dialect(), Dialect(";", "\\")])
def test_csv_round_trip_preserves_arbitrary_text(spark, table, tmp_path, dialect):
    texts = edge_case_strings()
    path = str(tmp_path / "csv")
    rows = [(text, key, texts[-key]) for key, text in enumerate(texts)]
    df = table("a string, key int, b string", rows)
    write_csv(df, path, dialect)
    assert_same_rows(read_csv(spark, path, df.schema, dialect), rows)
    expected_records = [(a or None, str(key), b or None) for a, key, b in rows]
    assert_same_rows(read_records(spark, path, df.columns, dialect), expected_records)


def test_single_line_dialect_replaces_only_line_breaks(spark, table, tmp_path):
    texts = edge_case_strings()
    path = str(tmp_path / "csv")
    dialect = Dialect(";", "\\", multi_line=False)
    rows = [(text, str(key), texts[-key]) for key, text in enumerate(texts)]
    write_csv(table("a string, key string, b string", rows), path, dialect)
    newline_to_space = str.maketrans("\r\n", "  ")
    expected = [
        [(text or "").translate(newline_to_space) or None for text in row]
        for row in rows
    ]
    assert_same_rows(read_records(spark, path, ["a", "key", "b"], dialect), expected)


def test_mixed_line_endings_are_parsed_and_preserved_in_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'a,b\r\n1,"x\r\ny"\n\r\n\n2\r\n3,\r\n,\r\n"4\r",z\r\n5,z,surplus\r\n6,""'
    )
    assert read_records(spark, str(tmp_path), ["a", "b"]).collect() == [
        ("1", "x\r\ny"),
        ("2", None),
        ("3", None),
        (None, None),
        ("4\r", "z"),
        ("5", "z"),
        ("6", None),
    ]


def test_leading_and_trailing_blank_lines_are_skipped(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'\r\n\na,b\r\n1,"x\n\r\ny"\r\n\r')
    (tmp_path / "blank.csv").write_bytes(b"\r\n")
    assert read_records(spark, str(tmp_path), ["a", "b"]).collect() == [
        ("1", "x\n\r\ny")
    ]


@pytest.mark.parametrize("piece_bytes", [131, 4096])
def test_chunked_read_matches_whole_file_read(
    monkeypatch, spark, awkward, tmp_path, piece_bytes
):
    archive = read_archive(spark, awkward, "profile_files").where(
        "file_id IN (0, 2, 5)"
    )
    input_dir = unpack(archive, str(tmp_path / "in box"))
    expected = read_records(spark, input_dir, COLUMNS).collect()
    monkeypatch.setattr(large_csv, "PIECE_BYTES", piece_bytes)
    chunked_df = read_records(spark, input_dir, COLUMNS)
    assert chunked_df.selectExpr("spark_partition_id()").distinct().count() >= 3
    assert Counter(chunked_df.collect()) == Counter(expected)


# Synthetic cases: literal quotes, a quoted trailing CR, and quoted lines that resemble records.
MESSY_CSV_CASES = {
    b"1,5'11\",a\n": ("1", "5'11\"", "a"),
    b'2,"x\r",\n': ("2", "x\r", None),
    b'3,"\r"\n': ("3", "\r", None),
    b'4,"y\r"\r\n': ("4", "y\r", None),
    b'5,"pasted\na,b,c\n9,""so"",\n\n,",z\n': ("5", 'pasted\na,b,c\n9,"so",\n\n,', "z"),
    b'6,12" and 7"" discs,"\n"\r\n': ("6", '12" and 7"" discs', "\n"),
}


@pytest.mark.parametrize("piece_bytes", [2**20, 3, 17])
@pytest.mark.parametrize("as_stream", [False, True])
def test_whole_file_chunked_compressed_and_streaming_reads_match(
    monkeypatch, spark, tmp_path, piece_bytes, as_stream
):
    monkeypatch.setattr(large_csv, "PIECE_BYTES", piece_bytes)
    input_dir = tmp_path / "in box"
    header = b'\n\r\n\n"a\n",b,c\n'
    input_dir.mkdir()
    (input_dir / "once.csv").write_bytes(header + b"".join(MESSY_CSV_CASES))
    (input_dir / "twice.csv").write_bytes(
        header + (2 * b"".join(MESSY_CSV_CASES)).rstrip(b"\r\n")
    )
    (input_dir / "packed.csv.gz").write_bytes(
        gzip.compress(header + b"".join(MESSY_CSV_CASES))
    )
    if as_stream:
        stream = stream_records(build_stream_reader(spark), str(input_dir), "abc")
        sink = ParquetSink(str(tmp_path / "out"))
        sink.start(stream, follow=False).awaitTermination()
        records = sink.read(spark, stream.schema)
    else:
        records = read_records(spark, str(input_dir), "abc")
    assert_same_rows(records, 4 * list(MESSY_CSV_CASES.values()))


def test_write_files_rejects_different_content_of_same_length(tmp_path):
    uri = f"file:{tmp_path}/a"
    task_files.write_files([(uri, b"one"), (uri, b"one")])
    with pytest.raises(FileExistsError):
        task_files.write_files([(uri, b"two")])


def test_write_sorted_respects_max_ordered_files(monkeypatch, spark, tmp_path):
    monkeypatch.setattr(tables, "MAX_ORDERED_FILES", 3)
    tables.write_sorted(spark.range(0, 500, 1, 10), str(tmp_path / "out"), "id")
    files = sorted((tmp_path / "out").glob("*.parquet"))
    assert len(files) == 3
    assert [key for file in files for key in pq.read_table(file)["id"].to_pylist()] == [
        *range(500)
    ]


def test_single_value_in_any_file_widens_inferred_type(spark, tmp_path):
    header = b"a,b,c,d,e,f\r\n"
    (tmp_path / "0.csv").write_bytes(b"")
    (tmp_path / "1.csv").write_bytes(header + b"-2147483648,1,1,1,1,\r\n")
    (tmp_path / "2.csv").write_bytes(
        header + b"+7,2147483648,9223372036854775808, 1,NaN\r\n"
    )
    types = ["int", "bigint", "double", "double", "string", "string"]
    schema_df = InferredSchema.of(spark, str(tmp_path)).table(spark)
    assert_same_rows(schema_df, zip(range(1, 7), "abcdef", types))
    typed_df = read_with_inferred_types(spark, str(tmp_path))
    assert typed_df.dtypes == list(zip("abcdef", types))
    assert sorted(typed_df.collect()) == [
        (-(2**31), 1, 1, 1, "1", None),
        (7, 2**31, 2**63, 1, "NaN", None),
    ]


def test_unpack_preserves_bytes_and_is_idempotent(spark, awkward, tmp_path):
    archive = read_archive(spark, awkward, "profile_files")
    output_dir = tmp_path / "in box"
    for _ in range(2):
        unpack(archive, str(output_dir))
    expected = {
        f"file_{row.file_id}.csv": row.csv_text.encode() for row in archive.collect()
    }
    assert {path.name: path.read_bytes() for path in output_dir.iterdir()} == expected


@pytest.mark.parametrize("mounted", [True, False])
def test_restore_dump_preserves_bytes(monkeypatch, table, tmp_path, mounted):
    monkeypatch.setattr("tablelab.sources.archive.is_mounted", lambda uri: mounted)
    chunks = [(7 * i - 50, "é😀\r\n"[: i % 5] * i) for i in range(60)]
    restore_dump(
        table("piece_id long, csv_text string", chunks[::-1]), str(tmp_path / "in box")
    )
    expected = "".join(text for _, text in chunks)
    assert (tmp_path / "in box" / "dump.csv").read_bytes() == expected.encode()


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_write_fails_if_path_exists(spark, tmp_path, write):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write(spark.range(1), str(tmp_path))


def test_run_sql_resolves_named_tables(spark):
    named_tables = {"few": spark.range(3), "many": spark.range(10)}
    actual = run_sql(
        spark, "SELECT sum(id) FROM many ANTI JOIN few USING (id)", named_tables
    )
    assert actual.first() == (42,)


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(workspace.CHECKPOINT_SETTING) in workspace.new_scratch_path(
        spark, "anything"
    )
