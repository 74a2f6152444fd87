"""Tests for decoding every supported layout and detecting damaged files. All test files are synthetic."""

import struct

import numpy as np
import pytest

from chromatally.functions.codec import MAX_STRIP_BYTES_KEY, encode_image
from chromatally.functions.colour import VALID_STEPS, quantisation_mask
from chromatally.operators.decoding import count_file_colours, decode_files
from chromatally.plans import coverage
from chromatally.workspace import default_settings
from tests.support import decoders, tables
from tests.support.encoders import (
    encode_bmp,
    encode_cmyk_jpeg,
    encode_gif,
    encode_png,
    encode_png_chunk,
)

RNG = np.random.default_rng(3)
PALETTE = RNG.integers(256, size=(128, 3))
IMAGE_SIZES = [(1, 1), (2, 3), (3, 1), (4, 9), (5, 2), (19, 23)]


def make_random_samples(*shape, below=256):
    return RNG.integers(below, size=shape)


def decode_all(spark, contents, **options):
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "image_path int, image_bytes binary"
    )
    return sorted(decode_files(files_df, **options).collect())


def to_rgb_array(row):
    return np.frombuffer(row.rgb_pixels, np.uint8).reshape(row.height, row.width, 3)


def assert_decoded_pixels(spark, cases, **options):
    """Assert that each file decodes to the expected pixels when read in full, in small strips or row by row."""
    for strip_bytes in (1 << 30, 100, 1):
        with default_settings(spark, {MAX_STRIP_BYTES_KEY: str(strip_bytes)}):
            rows = decode_all(spark, [content for content, _ in cases], **options)
        for row, (_, expected) in zip(rows, cases, strict=True):
            assert (row.reason, row.cause) == (None, None), (
                row.image_path,
                strip_bytes,
            )
            np.testing.assert_array_equal(
                to_rgb_array(row), expected, f"{row.image_path} by {strip_bytes}"
            )


def encode(spark, pixels, file_format):
    image_df = spark.createDataFrame(
        [(*pixels.shape[:2], pixels.astype(np.uint8).tobytes())],
        "h int, w int, p binary",
    )
    return image_df.select(encode_image(spark, "h", "w", "p", file_format)).first()[0]


def convert_to_jpeg(spark, content, progressive):
    java = spark._jvm.java
    imageio = spark._jvm.javax.imageio
    writer = imageio.ImageIO.getImageWritersByFormatName("jpg").next()
    buffer = java.io.ByteArrayOutputStream()
    options = writer.getDefaultWriteParam()
    output = imageio.stream.MemoryCacheImageOutputStream(buffer)
    options.setProgressiveMode(int(progressive))
    writer.setOutput(output)
    image = imageio.ImageIO.read(java.io.ByteArrayInputStream(content))
    writer.write(None, imageio.IIOImage(image, None, None), options)
    output.close()
    return buffer.toByteArray()


@pytest.fixture(scope="module")
def jpeg(spark):
    return encode(spark, make_random_samples(21, 26, 3), "jpg")


@pytest.mark.parametrize("interlaced", [False, True])
def test_png_layouts(spark, interlaced):
    cases = []
    for size in IMAGE_SIZES:
        for bands, rgb_bands in [
            (1, [0, 0, 0]),
            (2, [0, 0, 0]),
            (3, [0, 1, 2]),
            (4, [0, 1, 2]),
        ]:
            samples = make_random_samples(*size, bands)
            cases.append(
                (encode_png(samples, interlaced=interlaced), samples[..., rgb_bands])
            )
        for depth in (1, 2, 4, 8):
            samples = make_random_samples(*size, 1, below=min(2**depth, 128))
            cases.append(
                (
                    encode_png(samples, depth, PALETTE[: 2**depth], interlaced),
                    PALETTE[samples[..., 0]],
                )
            )
            cases.append(
                (
                    encode_png(samples, depth, None, interlaced),
                    samples[..., [0, 0, 0]] * 255 // (2**depth - 1),
                )
            )
    assert_decoded_pixels(spark, cases)


def test_transparency_and_gamma_are_ignored(spark):
    gamma = encode_png_chunk(b"gAMA", struct.pack(">I", 100_000))
    indexes = make_random_samples(3, 4, below=4)
    cases = [
        (encode_png([[[10, 20, 30, 0]]], chunks=gamma), [[[10, 20, 30]]]),
        (
            encode_png(
                [[[10, 20, 30]]],
                chunks=encode_png_chunk(b"tRNS", struct.pack(">3H", 10, 20, 30)),
            ),
            [[[10, 20, 30]]],
        ),
        (
            encode_png([[[77]]], chunks=gamma + encode_png_chunk(b"tRNS", b"\0M")),
            [[[77, 77, 77]]],
        ),
        (
            encode_png(
                indexes[..., None],
                palette=PALETTE,
                chunks=encode_png_chunk(b"tRNS", bytes(3)),
            ),
            PALETTE[indexes],
        ),
        (encode_gif([indexes], PALETTE, transparent=indexes[0, 0]), PALETTE[indexes]),
    ]
    assert_decoded_pixels(spark, cases)


@pytest.mark.parametrize("interlaced", [False, True])
def test_gif_decodes_to_first_frame(spark, interlaced):
    animations = [make_random_samples(2, *size, below=128) for size in IMAGE_SIZES]
    assert_decoded_pixels(
        spark,
        [
            (encode_gif(frames, PALETTE, interlaced), PALETTE[frames[0]])
            for frames in animations
        ],
    )


@pytest.mark.parametrize("top_down", [False, True])
def test_bmp_layouts(spark, top_down):
    greys = np.arange(256).repeat(3).reshape(256, 3)
    cases = []
    for size in IMAGE_SIZES:
        cases += [
            (encode_bmp(samples, None, top_down), samples[..., :3])
            for samples in (
                make_random_samples(*size, 3),
                make_random_samples(*size, 4),
            )
        ]
        indexes = make_random_samples(*size, 1, below=128)
        cases += [
            (encode_bmp(indexes, palette, top_down), palette[indexes[..., 0]])
            for palette in (PALETTE, greys)
        ]
    assert_decoded_pixels(spark, cases)


@pytest.mark.parametrize("file_format", ["png", "bmp"])
def test_lossless_encoding_round_trips(spark, file_format):
    pixels = make_random_samples(7, 5, 3)
    content = encode(spark, pixels, file_format)
    np.testing.assert_array_equal(decoders.decode(content)[1], pixels)
    assert_decoded_pixels(spark, [(content, pixels)])


def test_tiff_is_decoded_only_when_enabled(spark):
    pixels = make_random_samples(40, 90, 3)
    tiff = encode(spark, pixels, "tiff")
    assert decode_all(spark, [tiff])[0].reason == "unknown_format"
    assert_decoded_pixels(spark, [(tiff, pixels)], read_tiff=True)
    truncated_results = decode_all(
        spark, [tiff[:length] for length in range(4, len(tiff), 97)], read_tiff=True
    )
    assert {row.reason for row in truncated_results} == {"damaged"}


@pytest.mark.parametrize("step", VALID_STEPS)
def test_small_and_large_file_histograms_at_every_quantisation_step(spark, step):
    colours = np.array([0, 0xFFFFFF, *make_random_samples(3000, below=2**24)])
    grids = [
        RNG.choice(colours, size) for size in [(1, 1), (3, 5), (40, 50), (800, 700)]
    ]
    rows = [
        (index, encode_bmp(tables.unpack_rgb(grid))) for index, grid in enumerate(grids)
    ]
    files_df = spark.createDataFrame(rows, "image_path int, image_bytes binary")
    for row in count_file_colours(files_df, step=step).toArrow().to_pylist():
        grid = grids[row["image_path"]]
        assert row["total_pixels"] == grid.size
        assert row["histogram"] == sorted(
            tables.histogram(grid, quantisation_mask(step)).items()
        )


def test_cmyk_is_converted_to_rgb_multiplicatively(spark):
    cmyk_to_rgb = {
        (0, 0, 0, 0): [255, 255, 255],
        (0, 128, 255, 0): [255, 127, 0],
        (50, 100, 150, 60): [157, 119, 80],
        (0, 0, 0, 127): [128, 128, 128],
        (0, 0, 0, 255): [0, 0, 0],
    }
    assert_decoded_pixels(
        spark,
        [
            (encode_cmyk_jpeg(cmyk), np.full((8, 8, 3), rgb))
            for cmyk, rgb in cmyk_to_rgb.items()
        ],
    )


def test_progressive_jpeg_matches_baseline_and_requires_all_scans(spark):
    source_png = encode_png(make_random_samples(21, 26, 3))
    baseline, progressive = (
        convert_to_jpeg(spark, source_png, progressive) for progressive in (False, True)
    )
    assert b"\xff\xc2" in progressive
    assert_decoded_pixels(
        spark, [(progressive, to_rgb_array(decode_all(spark, [baseline])[0]))]
    )
    truncated_results = decode_all(
        spark, [progressive[:length] for length in range(3, len(progressive) - 2)]
    )
    assert [
        row.image_path for row in truncated_results if row.reason != "damaged"
    ] == []


def test_embedded_icc_profile_is_ignored(spark, jpeg):
    colour = spark._jvm.java.awt.color
    profile = (
        b"ICC_PROFILE\0\1\1"
        + colour.ICC_Profile.getInstance(colour.ColorSpace.CS_LINEAR_RGB).getData()
    )
    tagged = (
        jpeg[:20]
        + b"\xff\xe2"
        + struct.pack(">H", len(profile) + 2)
        + profile
        + jpeg[20:]
    )
    without_profile, with_profile = decode_all(spark, [jpeg, tagged])
    assert with_profile.rgb_pixels == without_profile.rgb_pixels


def test_truncated_file_is_damaged_iff_pixel_data_is_missing(spark, jpeg):
    valid_files = [
        jpeg,
        encode_png(make_random_samples(6, 5, 3)),
        encode_png(make_random_samples(6, 5, 1, below=16), 4, PALETTE[:16], True),
        encode_bmp(make_random_samples(4, 5, 3)),
    ]
    valid_files += [
        encode_bmp(make_random_samples(4, 4, 4)),
        encode_bmp(make_random_samples(3, 5, 1, below=4), PALETTE[:4]),
    ]
    truncated_files = [
        content[:length]
        for content in valid_files
        for length in range(len(content) + 1)
    ]
    for row, truncated in zip(
        decode_all(spark, truncated_files), truncated_files, strict=True
    ):
        outcome, pixels = decoders.decode(truncated)
        assert row.reason == (outcome if pixels is None else None), (
            truncated[:4],
            len(truncated),
        )


def test_gif_requires_only_first_frame_to_be_complete(spark):
    frames = make_random_samples(2, 20, 20, below=128)
    content = encode_gif(frames, PALETTE)
    first_frame_end = len(encode_gif(frames[:1], PALETTE)) - 2
    rows = decode_all(spark, [content[:length] for length in range(6, len(content))])
    assert [row.reason for row in rows] == ["damaged"] * (first_frame_end - 6) + [
        None
    ] * (len(content) - first_frame_end)


def test_files_with_end_marker_but_missing_pixels_are_damaged(spark, jpeg):
    incomplete_gif = bytearray(
        encode_gif([make_random_samples(4, 6, below=128)], PALETTE)
    )
    incomplete_gif[13 + 384 + 7] += 1
    incomplete_png = bytearray(encode_png(make_random_samples(2, 2, 3)))
    incomplete_png[16:24] = struct.pack(">II", 25_000, 25_000)
    rows = decode_all(
        spark, [jpeg[:-150] + b"\xff\xd9", bytes(incomplete_gif), bytes(incomplete_png)]
    )
    assert [row.reason for row in rows] == ["damaged"] * 3


def test_trailing_bytes_are_ignored(spark, jpeg):
    valid_files = [
        jpeg,
        encode_png(make_random_samples(3, 3, 3)),
        encode_gif([make_random_samples(3, 3, below=128)], PALETTE),
        encode_bmp(make_random_samples(3, 3, 3)),
    ]
    expected = [to_rgb_array(row) for row in decode_all(spark, valid_files)]
    assert_decoded_pixels(
        spark,
        [
            (content + b"\xff\xd8 trailing", pixels)
            for content, pixels in zip(valid_files, expected)
        ],
    )


def test_random_corruption_does_not_fail_job(spark, jpeg):
    valid_files = [
        jpeg,
        encode_png(make_random_samples(9, 9, 4)),
        encode_gif([make_random_samples(9, 9, below=128)], PALETTE, True),
        encode_bmp(make_random_samples(9, 9, 3)),
    ]
    corrupted_files = []
    for original in valid_files * 500:
        content = np.frombuffer(original, np.uint8).copy()
        content[make_random_samples(2, below=RNG.choice([60, len(original)]))] = (
            make_random_samples(2)
        )
        corrupted_files.append(content.tobytes())
    for row in decode_all(spark, corrupted_files):
        assert (
            row.rgb_pixels is None
            if row.reason
            else len(row.rgb_pixels) == row.height * row.width * 3
        )
        assert bool(row.cause) == bool(row.reason)


def test_decoded_images_match_reference_decoder(spark, data_dir):
    expected = {
        path: file
        for path, file in tables.load_listed_files(data_dir).items()
        if tables.count_pixels(file)
    }
    rows = coverage.decoded_images(spark, data_dir).collect()
    assert sorted(row.image_path for row in rows) == sorted(expected)
    for row in rows:
        file = expected[row.image_path]
        assert row.file_format == file["outcome"]
        np.testing.assert_allclose(
            to_rgb_array(row),
            file["levels"],
            rtol=0,
            atol=4 * (row.file_format == "jpeg"),
        )
