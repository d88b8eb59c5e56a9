"""Tests that splitting a JSON file across tasks yields the same records, IDs and errors as a whole-file read.

All input files are synthetic, and many are intentionally malformed.
"""

import hashlib
import json
import random

from coldaisle import Estate, Store
from coldaisle.ingest.feeds import FeedArchive, feed_file_ingest
from coldaisle.sources import landing
from coldaisle.sources.blocks import normalize_to_blocks
from coldaisle.sources.json_blocks import parse_json_blocks, read_json_blocks
from tests.builders import write_landing_files
from tests.support import assert_same_rows, rows_of, collect_values


def generate_nested_json(rng: random.Random, depth: int = 3) -> object:
    """Generate a random nested value whose strings contain JSON delimiters and escape characters."""
    text = "".join(
        rng.choices(
            ['"', "\\", "},{", "]", "[", "}", ",", "é", "\n", "a"], k=rng.randrange(6)
        )
    )
    kind = rng.choice("ooolsn" if depth else "sn")
    items = (
        [generate_nested_json(rng, depth - 1) for _ in range(rng.randrange(3))]
        if kind in "ol"
        else []
    )
    return {
        "o": {f"{text}{n}": item for n, item in enumerate(items)},
        "l": items,
        "s": text,
        "n": depth or None,
    }[kind]


def corrupt_one_byte(content: bytes, rng: random.Random) -> bytes:
    index = rng.randrange(len(content))
    return (
        content[:index]
        + bytes(rng.sample(b'",]}[{\\\xff', rng.randrange(2)))
        + content[index + 1 :]
    )


def parse_expected_records(content: bytes) -> list | None:
    try:
        value = json.loads(content.decode())
    except ValueError:
        return None
    return value if isinstance(value, list) else [value]


def read_blocks_by_file(session, folder, contents: list[bytes]) -> list[list[dict]]:
    paths = write_landing_files(
        folder,
        {f"a+b [{index}].json": content for index, content in enumerate(contents)},
    )
    blocks = rows_of(
        parse_json_blocks(
            normalize_to_blocks(read_json_blocks(session, paths)), "true"
        ).orderBy("block")
    )
    return [
        [block for block in blocks if block["path"].endswith(path)] for path in paths
    ]


def test_block_records_match_whole_file_parse(splitting, tmp_path):
    rng = random.Random(0)
    empty_objects = b",".join([b"{}"] * 20)
    arrays = ([generate_nested_json(rng) for _ in range(4 * n)] for n in range(40))
    valid = [
        json.dumps(value, indent=rng.choice([None, 1]), ensure_ascii=False).encode()
        for value in arrays
    ]
    corrupted = [corrupt_one_byte(content, rng) for content in valid[1:] * 2]
    templates = [
        b" \n[%s] \n",
        b"[%s,]",
        b"[,%s]",
        b"[%s",
        b"[%s,",
        b"[%s],",
        b"[%s]]",
        b"%s",
        b'"%s"',
    ]
    templates += [
        "\ufeff[%s]".encode(),
        b"[[%s]]",
        b"[%s][{},{},{},{},{}]",
        b'{"a":[%s],"b":{}}',
    ]
    edge_cases = [template % empty_objects for template in templates]
    doubled_commas = [b"[%s,%s]" % (b"{}," * n, empty_objects) for n in range(1, 8)]
    trailing_commas = [b"[%s]" % (b"{}," * n) for n in range(1, 8)]
    contents = [
        *valid,
        *corrupted,
        *edge_cases,
        *doubled_commas,
        *trailing_commas,
        b" ",
        b"}",
        b"7",
    ]

    blocks_by_file = read_blocks_by_file(splitting, tmp_path / "in", contents)
    for content, blocks in zip(contents, blocks_by_file):
        assert b"".join(block["content"] for block in blocks) == content
        assert {block["sha256"] for block in blocks} == {
            hashlib.sha256(content).hexdigest()
        }
        if (expected := parse_expected_records(content)) is None:
            assert {block["listed"] for block in blocks} == {None}, content
            continue
        actual = []
        for block in blocks:
            assert (block["part"]["records_before"], block["part"]["records"]) == (
                len(actual),
                len(expected),
            )
            actual += json.loads(block["listed"])
        assert actual == expected
    assert sum(map(len, blocks_by_file[: len(valid)])) > 20 * len(valid)


def test_malformed_file_is_rejected_without_loading_it_in_one_task(splitting, tmp_path):
    record = b'{"server_id": "a"}'
    contents = [
        b"\n".join([record] * 500),
        b'["' + b",".join([record] * 500) + b"]",
        b"[" + b",".join([record] * 500),
    ]
    for blocks in read_blocks_by_file(splitting, tmp_path / "in", contents):
        assert {block["listed"] for block in blocks} == {None} and max(
            len(block["content"]) for block in blocks
        ) < 100


def test_feed_ids_and_errors_match_between_split_and_whole_file_reads(
    splitting, folder, tmp_path, monkeypatch
):
    valid = [
        {"server_id": f"s{n}", "note": 'say "},{" \\', "disks": [{"n": n}, {}]}
        for n in range(200)
    ]
    files = {
        "good.json": json.dumps(valid),
        "late.json": json.dumps(
            [*valid[:150], {"observed_at": "never"}, *valid, 7], indent=2
        ),
        "stray.json": json.dumps([*valid[:90], '{"server_id": "in a string"}', *valid]),
        "single.json": json.dumps({"server_id": "one", "parts": valid}),
        "cut.json": json.dumps(valid)[:-1],
        "empty.json": "[" + " " * 20 + "]",
        "beside.csv": "server_id\n" + "s\n" * 10,
    }
    write_landing_files(
        tmp_path / "landing" / "server",
        {name: text.encode() for name, text in files.items()},
    )

    def run_ingest(whole_file_bytes: int) -> list[list[dict]]:
        monkeypatch.setattr(landing, "WHOLE_FILE_BYTES", whole_file_bytes)
        store = Store(splitting, tmp_path / f"store-{whole_file_bytes}")
        events = feed_file_ingest(
            splitting, folder.path, store.folder.uri, f"{tmp_path}/landing"
        )
        archive = FeedArchive(store)
        return list(
            map(
                rows_of,
                (
                    events,
                    archive.outcomes(),
                    archive.archive.read().where("file_name = 'good.json'"),
                ),
            )
        )

    (*whole, archived_whole), (*split, archived_split) = run_ingest(
        10**9
    ), run_ingest(10)
    for actual, expected in zip(split, whole):
        assert_same_rows(actual, expected)
    assert {(row["error_code"], row["records_published"]) for row in split[1]} == {
        (None, 200),
        (None, 1),
        (None, 10),
        ("INVALID_TIMESTAMP", 150),
        ("INVALID_JSON_RECORD", 90),
        ("UNREADABLE_FILE", 0),
        ("EMPTY_FILE", 0),
    }
    assert (
        len(archived_whole) == 1
        and max(len(block["content"]) for block in archived_split) < 200
    )


def test_paginated_listing_discovers_each_file_once(
    spark, folder, store_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "FILES_PER_PAGE", 4)
    landing_zone = landing.LandingZone(
        Estate(spark, folder.path),
        Store(spark, store_dir),
        f"{tmp_path}/landing",
        ["server"],
    )
    for batch_id, file_count in enumerate((8, 3)):
        files = {f"{batch_id}-{index}.json": b"{}" for index in range(file_count)}
        write_landing_files(
            tmp_path / "landing" / "server" / str(batch_id),
            files | {"next.json.uploading": b"{"},
        )
        landing_zone.pick_up()
        assert collect_values(
            landing_zone.pickups.added_by(batch_id), "file_name"
        ) == sorted(files)
    landing_zone.pick_up()
    assert landing_zone.pickups.batches() == [0, 1]
