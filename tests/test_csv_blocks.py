"""Tests that reading a CSV file in parallel blocks gives the same rows, IDs and errors as a single-task read."""

import csv
import hashlib
import io
import random

from coldaisle import Store
from coldaisle.ingest.feeds import FeedArchive, feed_file_ingest
from coldaisle.ingest.uploads import UploadIntake, inventory_row_publish
from coldaisle.session import run_concurrently
from coldaisle.sources import landing
from coldaisle.sources.blocks import normalize_to_blocks
from coldaisle.sources.csv_blocks import parse_csv_blocks, read_csv_blocks
from tests.builders import write_landing_files
from tests.support import assert_same_rows, rows_of, collect_values

OWNERS_HEADER = b"owner_key,name,owner_type,contact_email\r\n"
UTF8_BOM = "\ufeff".encode()


def test_blocks_preserve_file_bytes_and_split_on_record_boundaries(splitting, tmp_path):
    # Generate random files with stray, escaped and unclosed quotes and every line ending style.
    rng = random.Random(0)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é",
        " ",
        "\ufeff",
    ]
    texts = (
        "\ufeff" * (n % 2) + "\n" * (n % 9) + "".join(rng.choices(tokens, k=40 * n + 9))
        for n in range(60)
    )
    files = {f"a+b %20[{index}].csv": text.encode() for index, text in enumerate(texts)}
    blocks = rows_of(
        parse_csv_blocks(
            normalize_to_blocks(
                read_csv_blocks(splitting, write_landing_files(tmp_path / "in", files))
            ),
            "true",
        )
    )
    for name, content in files.items():
        file_blocks = sorted(
            (block for block in blocks if block["path"].endswith(name)),
            key=lambda block: block["block"],
        )
        assert b"".join(block["content"] for block in file_blocks) == content
        assert {block["sha256"] for block in file_blocks} == {
            hashlib.sha256(content).hexdigest()
        }
        header, *records = filter(
            None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        )
        for block in file_blocks:
            expected = [
                header,
                *records[block["part"]["records_before"] :][: len(block["records"])],
            ]
            assert [
                next(csv.reader([text]))
                for text in (block["header_record"], *block["records"])
            ] == expected
        assert (
            sum(len(block["records"]) for block in file_blocks)
            == file_blocks[0]["part"]["records"]
            == len(records)
        )
    assert len(blocks) > 20 * len(files)


def test_upload_ids_and_errors_match_between_split_and_whole_file_reads(
    splitting, folder, tmp_path, monkeypatch
):
    rows = b"".join(
        b'k%d,"Name\nof ""%d""\n,\n",team,\r\n%s' % (n, n, b" ,,,\n" * (n % 7 == 0))
        for n in range(300)
    )
    files = {
        "owners.csv": UTF8_BOM + OWNERS_HEADER + rows.rstrip(),
        "owners_copy.csv": UTF8_BOM + OWNERS_HEADER + rows.rstrip(),
        "owners_short.csv": OWNERS_HEADER + rows + b"too,short\n" + rows,
        "owners_latin.csv": OWNERS_HEADER + rows + b"caf\xe9,,,\n",
        "owners_blank.csv": b"\n" * 20 + OWNERS_HEADER + b",,,\n" * 20,
        "sites.csv": OWNERS_HEADER + rows,
    }
    write_landing_files(tmp_path / "landing" / "inventory", files)

    def ingest_uploads(whole_file_bytes: int) -> list[list[dict]]:
        monkeypatch.setattr(landing, "WHOLE_FILE_BYTES", whole_file_bytes)
        store = Store(splitting, tmp_path / f"store-{whole_file_bytes}")
        published = inventory_row_publish(
            splitting, folder.path, store.folder.uri, f"{tmp_path}/landing"
        )
        intake = UploadIntake(store)
        return list(
            map(
                rows_of,
                (
                    published,
                    intake.file_runs.read(),
                    intake.errors.read(),
                    intake.archive.read(),
                ),
            )
        )

    (*whole, archived_whole), (*split, archived_split) = ingest_uploads(
        10**9
    ), ingest_uploads(10)
    for actual, expected in zip(split, whole):
        assert_same_rows(actual, expected)
    assert sorted(row["row_number"] for row in split[0]) == list(range(2, 302))
    assert {(row["error_code"], row["row_number"]) for row in split[2]} == {
        ("MALFORMED_ROW", 345),
        ("INVALID_CSV", None),
        ("EMPTY_FILE", None),
        ("INVALID_HEADERS", 1),
    }
    assert (
        len(archived_whole) == 2
        and max(len(block["content"]) for block in archived_split) < 200
    )


def test_large_feed_is_read_in_parallel_and_stops_at_first_invalid_record(
    spark, folder, store_dir, tmp_path
):
    lines = (
        b's%d,%s,"%s"\n' % (n, b"never" * (n in (41_000, 47_000)), b"a note,\n" * 12)
        for n in range(50_000)
    )
    content = b"server_id,observed_at,note\n" + b"".join(lines)
    (path,) = write_landing_files(tmp_path / "landing" / "server", {"big.csv": content})
    events = feed_file_ingest(spark, folder.path, store_dir, f"{tmp_path}/landing")

    store = Store(spark, store_dir)
    prefix = hashlib.sha256(content).hexdigest()[:24]
    ids, outcomes, sizes = run_concurrently(
        spark,
        lambda: collect_values(
            events.selectExpr("replace(message_id, '-') AS id", "asset_id"),
            "id",
            "asset_id",
        ),
        lambda: collect_values(
            FeedArchive(store).outcomes(), "error_code", "records_published"
        ),
        lambda: collect_values(
            store.log("landing_pickups").read().selectExpr("length(content) AS size"),
            "size",
        ),
    )
    assert ids == [(f"{prefix}{n + 1:08x}", f"s{n}") for n in range(41_000)]
    assert outcomes == [("INVALID_TIMESTAMP", 41_000)]
    assert (
        sum(sizes) == len(content) > 50 * max(sizes)
        and spark.read.text(path).rdd.getNumPartitions() > 1
    )
