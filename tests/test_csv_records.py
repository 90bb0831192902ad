"""Tokenising of landed CSV members: quoting, line ends, byte-order mark, header binding."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

import pyarrow as pa

from counterflow.sources.archives import OUTPUT_FIELDS, _unpack_batches, _unpack_rows, csv_records
from counterflow.sources.tables import PIECE_BYTES, in_pieces, joined_pieces
from counterflow.sources.timeline import RAW_FIELDS, _parse_batches, map_header, tokenize_deliveries


def _zip(text: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("Bezirke.csv", text)
    return buffer.getvalue()


def test_quoting_line_ends_and_bom():
    # Made-up records: a quoted name with a separator and a line break, doubled quotes, CRLF ends.
    data = '\ufeffName;Value\r\n"A; ""B""\r\nC";1\r\n\r\nD;2\r\n'.encode()
    header, records = csv_records(data)
    assert header == ["Name", "Value"]
    assert list(records) == [['A; "B"\r\nC', "1"], ["D", "2"]]


def test_fields_bind_by_header_name_case_ignored():
    # Made-up archive: reordered, upper-case header, an extra column, a short record, an empty field.
    text = b"GKZ;TIMESTAMP;BEZIRK;Anzahl;Anzahl_Inzidenz;Extra\n1;2021-03-01T08:00:00;A;5;1,5;x\n2;2021-03-01T08:00:00\n3;;;;;\n"
    rows = _unpack_rows("p", "b", _zip(text), "Bezirke.csv")
    status, first, short, empty = rows
    assert status[2:4] == (0, "read")
    assert first[2:9] == (1, "read", "A", "5", "1,5", "1", "2021-03-01T08:00:00")
    assert first[9] == ["extra"]
    assert short[4:9] == (None, None, None, "2", "2021-03-01T08:00:00")
    assert empty[4:9] == ("", "", "", "3", "")


def test_unreadable_and_missing_member():
    assert next(_unpack_rows("p", "b", b"not a zip", "Bezirke.csv"))[3] == "unreadable"
    assert next(_unpack_rows("p", "b", None, "Bezirke.csv"))[3] == "unreadable"
    other = io.BytesIO()
    with zipfile.ZipFile(other, "w") as archive:
        archive.writestr("Gemeinden.csv", b"x")
    assert next(_unpack_rows("p", "b", other.getvalue(), "Bezirke.csv"))[3] == "missing_member"


def test_header_repair_and_mapping():
    header = ["Datum", "BundeslandID", "Bevölkerung", "Gruppe<24_M_1", "Gruppe<24_W_1", "Gruppe<24_D_1",
              "Gruppe_>84_D_1", "Gruppe<24_M_1", "Gruppe<24_W_1", "Gruppe<24_D_1", "EingetrageneImpfungenModerna_2",
              "Unbekannt"]
    columns, repaired = map_header(header)
    assert repaired
    assert columns == ["reported_at", "region_id", "population", "cohort_0_24_m_1", "cohort_0_24_w_1",
                       "cohort_0_24_d_1", "cohort_85_up_d_1", "cohort_0_24_m_2", "cohort_0_24_w_2",
                       "cohort_0_24_d_2", "product_moderna_2", None]
    assert map_header(["gruppe<24_m_1", "GRUPPE<24_M_2"]) == (["cohort_0_24_m_1", "cohort_0_24_m_2"], False)


def test_a_large_delivery_comes_in_small_batches():
    """A delivery's records are passed on as they are read, however many it has."""
    # Made-up delivery with a byte-order mark.
    text = "\ufeffDatum;BundeslandID\n" + "".join(f"2022-03-01T23:59:59+01:00;{i}\n" for i in range(5_000))
    landed = pa.RecordBatch.from_pydict({"path": ["p"], "content": [text.encode()]})
    batches = list(_parse_batches(iter([landed])))
    assert max(b.num_rows for b in batches) * len(RAW_FIELDS) <= OUTPUT_FIELDS
    rows = pa.Table.from_batches(batches)
    assert rows["record_no"].to_pylist() == list(range(5_001))
    assert rows["region_id_text"].to_pylist() == [None, *map(str, range(5_000))]


def test_records_are_the_same_from_pieces():
    # Made-up text: a lone CR, the characters that stand in for it, a quoted line break, letters of several bytes.
    data = '\ufeffa;b\r\nx\ry;\ue000r\n"ö\r\nü";\ue000s\r\n€;\r'.encode()
    expected = [["x\ry", "\ue000r"], ["ö\r\nü", "\ue000s"], ["€", "\r"]]
    for size in (3, 4, 7, len(data)):
        header, records = csv_records(pa.py_buffer(data[i:i + size]) for i in range(0, len(data), size))
        assert (header, list(records)) == (["a", "b"], expected)


def test_large_files_reach_python_in_pieces(spark):
    """What a worker holds at a time does not grow with the files that landed."""
    # Made-up deliveries: one long, one without content, one that ends where a piece does.
    text = b"Datum;BundeslandID\n" + b"".join(b"2022-03-01T23:59:59+01:00;%d\n" % i for i in range(3_000))
    contents = {"a": text, "b": None, "c": b"x" * PIECE_BYTES}
    files = spark.createDataFrame([(k, bytearray(v) if v else None) for k, v in contents.items()], "path string, content binary")
    pieces = in_pieces(files.coalesce(1)).toArrow()
    assert max(len(c or b"") for c in pieces["content"].to_pylist()) == PIECE_BYTES
    joined = {path: [b and b.to_pybytes() for b in buffers] for path, buffers in joined_pieces(iter(pieces.to_batches()))}
    assert joined.pop("b") == [None]
    assert {path: b"".join(parts) for path, parts in joined.items()} == {"a": text, "c": contents["c"]}
    sent = tokenize_deliveries(files)._jdf.queryExecution().optimizedPlan().toString()
    assert "explode(sequence(" in sent
    assert tokenize_deliveries(files).where("record_no > 0").count() == 3_000


def test_a_large_archive_is_never_unpacked_whole():
    """Memory for an archive does not grow with the text in it."""
    # Made-up records with a long district name, 40 MB in all.
    text = b"Bezirk;GKZ\n" + b"".join(b"%s;%d\n" % (b"x" * 100_000, i) for i in range(400))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("Bezirke.csv", text)
    landed = pa.RecordBatch.from_pydict({"path": ["p"], "batch_id": ["b"], "content": [buffer.getvalue()]})
    del text, buffer
    tracemalloc.start()
    rows = _unpack_rows("p", "b", landed["content"][0].as_py(), "Bezirke.csv")
    found = [(row[2], row[3], row[7]) for row in rows]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(0, "read", None), *((i + 1, "read", str(i)) for i in range(400))]
    assert peak < 10_000_000
    unpacked = pa.Table.from_batches(_unpack_batches("Bezirke.csv")(iter([landed])))
    assert unpacked["area_id_text"].to_pylist() == [None, *map(str, range(400))]
