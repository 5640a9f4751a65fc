"""Test the fixity audit by injecting corruption into synthetic WARC files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
from itertools import accumulate, pairwise

import pytest

from pulselake.llm.fixity import (
    audit_merkle_trees,
    build_merkle_trees,
    find_mismatched_leaves,
    list_replicas,
)
from pulselake.llm.warc import scan_extents
from pulselake.sources.scratch import Scratch
from tests.compare import assert_same_rows
from tests.llm.samples import generate_text

SCHEMA = "file string, replica string, content binary"


def record(
    record_id: int, num_words: int = 30, zipped: bool = True, seed: int = 0
) -> bytes:
    block = generate_text(record_id + seed, num_words).encode()
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: {make_uri(record_id)}\r\nContent-Length: {len(block)}\r\n"
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}\r\n\r\n"
    )
    record_bytes = header.encode() + block + b"\r\n\r\n"
    return gzip.compress(record_bytes, mtime=0) if zipped else record_bytes


def make_uri(record_id: int) -> str:
    return f"http://example.org/{record_id}"


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


RECORDS = [record(record_id) for record_id in range(60)]
INTACT_CONTENT = b"".join(RECORDS)
RECORD_BYTE_RANGES = list(pairwise(accumulate(map(len, RECORDS), initial=0)))


def build_trees_from_rows(spark, rows: list[tuple]):
    files = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS level", "2 AS start"
    )
    return build_merkle_trees(files, range_bytes=700, fanout=3)


def intact(file: str, *replicas: str, size: int = len(INTACT_CONTENT)) -> list[tuple]:
    return [(file, replica, "intact", 0, size, None, None) for replica in replicas]


@pytest.mark.parametrize("zipped", [True, False])
def test_extents_cover_file_and_bit_flip_affects_only_one_record(zipped):
    records = [
        record(record_id, num_words, zipped)
        for record_id, num_words in enumerate([0, 5, 40_000, 30, 3000])
    ]
    content = b"".join(records)
    end_offsets = list(accumulate(map(len, records)))
    intact_extents = list(scan_extents(io.BytesIO(content)))
    assert [(extent.end, extent.readable) for extent in intact_extents] == [
        (end, True) for end in end_offsets
    ]
    for offset in [
        *range(end_offsets[1]),
        *random.Random(0).sample(range(len(content)), 20),
    ]:
        extents = list(scan_extents(io.BytesIO(flip_bit(content, offset))))
        assert [extent.start for extent in extents] == [
            0,
            *(extent.end for extent in extents[:-1]),
        ]
        assert extents[-1].end == len(content)
        assert [
            extent.start <= offset < extent.end
            for extent in set(intact_extents) - set(extents)
        ] == [True]


def test_audit_locates_each_corruption_type(spark):
    altered_record = record(59, seed=100)
    content_by_file = {
        "sound": INTACT_CONTENT,
        "rot": flip_bit(INTACT_CONTENT, RECORD_BYTE_RANGES[17][0] + 50),
        "cut": INTACT_CONTENT[: RECORD_BYTE_RANGES[58][0] + 9],
        "edit": b"".join([*RECORDS[:59], altered_record]),
        "shift": b"".join([*RECORDS[:59], b"junk", RECORDS[59]]),
    }
    rows = [(name, "a", content) for name, content in content_by_file.items()]
    rows += [
        (name, replica, INTACT_CONTENT)
        for name in [*content_by_file, "lost"]
        for replica in "bc"
    ]
    last_start, last_end = RECORD_BYTE_RANGES[59]
    expected = [
        *intact("sound", "a"),
        ("rot", "a", "corrupt", *RECORD_BYTE_RANGES[17], None, None),
        ("rot", "a", "missing", *RECORD_BYTE_RANGES[17], make_uri(17), "b"),
        (
            "cut",
            "a",
            "corrupt",
            RECORD_BYTE_RANGES[58][0],
            RECORD_BYTE_RANGES[58][0] + 9,
            None,
            None,
        ),
        *(
            (
                "cut",
                "a",
                "missing",
                *RECORD_BYTE_RANGES[record_id],
                make_uri(record_id),
                "b",
            )
            for record_id in (58, 59)
        ),
        (
            "edit",
            "a",
            "altered",
            last_start,
            last_start + len(altered_record),
            make_uri(59),
            None,
        ),
        ("edit", "a", "missing", *RECORD_BYTE_RANGES[59], make_uri(59), "b"),
        ("shift", "a", "corrupt", last_start, last_start + 4, None, None),
        ("shift", "a", "moved", last_start + 4, last_end + 4, make_uri(59), None),
        ("lost", "a", "missing_file", None, None, None, "b"),
        *(row for name in [*content_by_file, "lost"] for row in intact(name, "b", "c")),
    ]
    assert_same_rows(audit_merkle_trees(build_trees_from_rows(spark, rows)), expected)


def test_traverses_only_mismatched_subtree(spark):
    trees = build_trees_from_rows(
        spark,
        [
            ("f", "a", INTACT_CONTENT),
            ("f", "b", flip_bit(INTACT_CONTENT, RECORD_BYTE_RANGES[40][0] + 50)),
        ],
    )
    file_replicas = spark.createDataFrame(
        [("f", ["a", "b"])], "file string, holders array<string>"
    )
    with Scratch(spark) as scratch:
        leaves = find_mismatched_leaves(trees, file_replicas, 4, scratch).collect()
    assert {leaf.start for leaf in leaves} == {
        start
        for start, _ in RECORD_BYTE_RANGES
        if start // 700 == RECORD_BYTE_RANGES[40][0] // 700
    }


def test_audits_replica_directories_on_disk(spark, tmp_path):
    for replica, content in ("a", INTACT_CONTENT), (
        "b",
        INTACT_CONTENT[: RECORD_BYTE_RANGES[59][0]],
    ):
        (tmp_path / replica / "crawl 1").mkdir(parents=True)
        (tmp_path / replica / "crawl 1" / "0.warc.gz").write_bytes(content)
    files = list_replicas(
        spark, {replica: f"{tmp_path}/{replica}/" for replica in "ab"}
    )
    expected = [
        *intact("crawl 1/0.warc.gz", "a"),
        (
            "crawl 1/0.warc.gz",
            "b",
            "missing",
            *RECORD_BYTE_RANGES[59],
            make_uri(59),
            "a",
        ),
    ]
    assert_same_rows(audit_merkle_trees(build_merkle_trees(files)), expected)


def test_edge_case_rows(spark):
    record_a, record_b = record(0), record(0, seed=1)
    rows = [
        ("twice", "a", INTACT_CONTENT),
        ("twice", "a", INTACT_CONTENT),
        ("twice", "b", None),
        (None, "a", INTACT_CONTENT),
        ("x", None, INTACT_CONTENT),
    ]
    rows += [
        ("empty", "a", b""),
        ("empty", "b", b""),
        ("tie", "a", record_a),
        ("tie", "b", record_b),
    ]
    rows += [("junk", "a", b"junk"), ("junk", "b", b"junk")]
    expected = [
        *intact("twice", "a"),
        ("twice", "b", "missing_file", None, None, None, "a"),
        *intact("empty", "a", "b", size=0),
        ("tie", "a", "disputed", 0, len(record_a), make_uri(0), None),
        ("tie", "b", "disputed", 0, len(record_b), make_uri(0), None),
        *(("junk", replica, "corrupt", 0, 4, None, None) for replica in "ab"),
    ]
    assert_same_rows(audit_merkle_trees(build_trees_from_rows(spark, rows)), expected)


def test_empty_table(spark):
    assert audit_merkle_trees(build_trees_from_rows(spark, [])).collect() == []
