"""Tests for very large images and inflated header dimensions.

Runs in a separate Spark session with a 2 GB heap. All test files are synthetic.
"""

import multiprocessing
import struct
import zlib
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import SparkSession

from chromatally.operators.decoding import decode_files
from chromatally.plans.coverage import run_coverage_job
from tests.support.encoders import (
    PNG_SIGNATURE,
    encode_bmp,
    encode_gif,
    encode_png,
    encode_png_chunk,
)
from tests.test_decoding import convert_to_jpeg, encode


def make_striped_png(side, depth, colour_type, upper_row, lower_row):
    """Build a square PNG from two compressed blocks: one for the first 1000 rows and one repeated for the rest."""
    blocks, checksum = [], 1
    for row, repeats in [(upper_row, 1), (lower_row, side // 1000 - 1)]:
        raw = (b"\0" + row) * 1000
        deflater = zlib.compressobj(1, wbits=-15)
        blocks += [deflater.compress(raw) + deflater.flush(zlib.Z_FULL_FLUSH)] * repeats
        for _ in range(repeats):
            checksum = zlib.adler32(raw, checksum)
    stream = b"".join([b"\x78\x01", *blocks, b"\x03\0", struct.pack(">I", checksum)])
    header = struct.pack(">IIBBBBB", side, side, depth, colour_type, 0, 0, 0)
    return (
        PNG_SIGNATURE
        + encode_png_chunk(b"IHDR", header)
        + encode_png_chunk(b"IDAT", stream)
        + encode_png_chunk(b"IEND", b"")
    )


def patch_header_dimensions(content, offset, struct_format, side):
    dimensions = struct.pack(struct_format, side, side)
    return content[:offset] + dimensions + content[offset + len(dimensions) :]


def make_images_with_inflated_dimensions(spark):
    """Yield (name, content) for small, otherwise valid images whose headers overstate their dimensions.

    Some are padded so that the file size is plausible for the declared dimensions.
    """
    noise = np.random.default_rng(0).integers(128, size=(480, 480, 3))
    jpegs = {
        "jpg": encode(spark, noise, "jpg"),
        "progressive.jpg": convert_to_jpeg(spark, encode_bmp(noise), progressive=True),
    }
    for side in (7_000, 26_700):
        for name, jpeg in jpegs.items():
            sof_offset = jpeg.index(b"\xff\xc0" if name == "jpg" else b"\xff\xc2")
            yield f"false-{side}.{name}", patch_header_dimensions(
                jpeg, sof_offset + 5, ">HH", side
            )
        yield f"false-{side}.png", patch_header_dimensions(
            encode_png(noise), 16, ">II", side
        )
        yield f"false-{side}.gif", patch_header_dimensions(
            encode_gif([noise[..., 0]], noise[0, :128]), 13 + 384 + 5, "<HH", side
        )
        yield f"false-{side}.bmp", patch_header_dimensions(
            encode_bmp(noise), 18, "<ii", side
        )
    padding = bytes(3 << 20)
    yield "false-padded.jpg", patch_header_dimensions(
        jpegs["jpg"], jpegs["jpg"].index(b"\xff\xc0") + 5, ">HH", 26_700
    ) + padding
    yield "false-padded.png", patch_header_dimensions(
        encode_png(noise), 16, ">II", 26_700
    ) + padding


def analyse_with_little_memory(folder):
    builder = SparkSession.builder.master("local[2]").config(
        "spark.driver.memory", "2g"
    )
    with builder.config("spark.ui.enabled", False).config(
        "spark.sql.shuffle.partitions", 2
    ).getOrCreate() as spark:
        spark.sparkContext.setLogLevel("OFF")
        rgb_png = make_striped_png(
            19_000, 8, 2, b"\xff\0\0" * 19_000, b"\0\0\xff" * 19_000
        )
        bilevel_png = make_striped_png(27_000, 1, 0, b"\xff" * 3375, bytes(3375))
        files = {
            "bilevel.png": bilevel_png,
            **{f"copy-{index}.png": rgb_png for index in range(6)},
        }
        for name, content in [
            *files.items(),
            *make_images_with_inflated_dimensions(spark),
        ]:
            Path(folder, name).write_bytes(content)
        tables = run_coverage_job(spark, folder).tables
        colour_counts = [
            (Path(path).name, colour, pixels)
            for path, colour, _, pixels in tables.detailed_colours.collect()
        ]
        failure_reasons = {
            Path(row.image_path).name: row.reason
            for row in tables.failed_images.collect()
        }
        with pytest.raises(Exception, match="does not fit in one value"):
            decode_files(
                spark.createDataFrame(
                    [("x", bilevel_png)], "image_path string, image_bytes binary"
                )
            ).collect()
    return sorted(colour_counts), failure_reasons


def test_counts_large_images_and_flags_inflated_dimensions_as_damaged(tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        colour_counts, failure_reasons = pool.submit(
            analyse_with_little_memory, str(tmp_path)
        ).result()
    stripes = [("#0000f0", 18_000 * 19_000), ("#f00000", 1000 * 19_000)]
    assert colour_counts == [
        ("bilevel.png", "#000000", 26_000 * 27_000),
        ("bilevel.png", "#f0f0f0", 1000 * 27_000),
        *((f"copy-{index}.png", *stripe) for index in range(6) for stripe in stripes),
    ]
    assert (
        failure_reasons == {path.name: "damaged" for path in tmp_path.glob("false-*")}
        and len(failure_reasons) == 12
    )
