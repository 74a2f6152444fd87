"""Encode small test images in every layout, without an imaging library."""

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# (start row, start column, row step, column step) for each pass of an interlaced PNG.
ADAM7_PASSES = [
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
]


def gif_row_order(height):
    return [
        row
        for start, step in [(0, 8), (4, 8), (2, 4), (1, 2)]
        for row in range(start, height, step)
    ]


def encode_png_chunk(chunk_type, data):
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(samples, depth=8, palette=None, interlaced=False, chunks=b""):
    """Encode a PNG image.

    ``samples`` is height × width × 1 (grey or palette index), 2 (grey, alpha), 3 (RGB) or 4 (RGBA).
    """
    samples = np.asarray(samples)
    height, width, n_channels = samples.shape
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[n_channels]
    scanlines = []
    for top, left, row_step, col_step in ADAM7_PASSES if interlaced else [(0, 0, 1, 1)]:
        for row in samples[top::row_step, left::col_step] if left < width else []:
            bits = np.unpackbits(
                row.astype(">u2").reshape(-1, 1).view(np.uint8), axis=1
            )[:, 16 - depth :]
            scanlines.append(b"\0" + np.packbits(bits).tobytes())
    return b"".join(
        [
            PNG_SIGNATURE,
            encode_png_chunk(
                b"IHDR",
                struct.pack(
                    ">IIBBBBB", width, height, depth, colour_type, 0, 0, interlaced
                ),
            ),
            (
                encode_png_chunk(b"PLTE", np.asarray(palette, np.uint8).tobytes())
                if palette is not None
                else b""
            ),
            chunks,
            encode_png_chunk(b"IDAT", zlib.compress(b"".join(scanlines))),
            encode_png_chunk(b"IEND", b""),
        ]
    )


def encode_gif(frames, palette, interlaced=False, transparent=None):
    """Encode a GIF with one LZW code per byte. ``frames`` are matrices of indexes into a 128-colour ``palette``."""
    height, width = frames[0].shape
    parts = [
        b"GIF89a",
        struct.pack("<HHBBB", width, height, 0xF6, 0, 0),
        np.asarray(palette, np.uint8).tobytes(),
    ]
    for frame in frames:
        if transparent is not None:
            parts.append(b"!\xf9\x04\x01\0\0" + bytes([transparent, 0]))
        indexes = (
            frame[gif_row_order(height) if interlaced else slice(None)]
            .astype(np.uint8)
            .tobytes()
        )
        codes = (
            b"".join(
                b"\x80" + indexes[offset : offset + 100]
                for offset in range(0, len(indexes), 100)
            )
            + b"\x81"
        )
        blocks = [codes[offset : offset + 255] for offset in range(0, len(codes), 255)]
        parts += [
            b",",
            struct.pack("<HHHHBB", 0, 0, width, height, 0x40 * interlaced, 7),
        ]
        parts += [bytes([len(block)]) + block for block in [*blocks, b""]]
    return b"".join([*parts, b";"])


def encode_bmp(samples, palette=None, top_down=False):
    """Encode a BMP image.

    ``samples`` is height × width × 1 (palette index), 3 (RGB) or 4 (RGB and an unused byte).
    """
    samples = np.asarray(samples, np.uint8)
    height, width, n_channels = samples.shape
    stored_samples = (
        samples[..., [2, 1, 0, 3][:n_channels]] if n_channels > 1 else samples
    )
    pixel_data = b"".join(
        row.tobytes() + bytes(-row.size % 4)
        for row in (stored_samples if top_down else stored_samples[::-1])
    )
    colour_table = (
        b""
        if palette is None
        else b"".join(bytes([blue, green, red, 0]) for red, green, blue in palette)
    )
    header_fields = (
        width,
        -height if top_down else height,
        1,
        8 * n_channels,
        0,
        len(pixel_data),
        0,
        0,
        len(colour_table) // 4,
        0,
    )
    pixel_offset = 54 + len(colour_table)
    return (
        b"BM"
        + struct.pack(
            "<IIIIiiHHIIiiII",
            pixel_offset + len(pixel_data),
            0,
            pixel_offset,
            40,
            *header_fields,
        )
        + colour_table
        + pixel_data
    )


def encode_jpeg_segment(marker, data):
    return bytes([0xFF, marker]) + struct.pack(">H", len(data) + 2) + data


def encode_cmyk_jpeg(cmyk):
    """Encode an 8 × 8 JPEG of a solid ``cmyk`` colour, stored inverted following the Adobe convention."""
    bits = ""
    for value in cmyk:
        dc_coefficient = 127 - value
        size = abs(dc_coefficient).bit_length()
        magnitude = (
            f"{dc_coefficient if dc_coefficient > 0 else dc_coefficient + 2**size - 1:0{size}b}"
            if size
            else ""
        )
        bits += f"{size:04b}{magnitude}0"
    bits += "1" * (-len(bits) % 8)
    component_ids = range(1, 5)
    segments = [
        (0xEE, b"Adobe\0d\0\0\0\0\0"),
        (0xDB, bytes([0] + [8] * 64)),
        (
            0xC0,
            struct.pack(">BHHB", 8, 8, 8, 4)
            + b"".join(
                bytes([component_id, 0x11, 0]) for component_id in component_ids
            ),
        ),
        # Huffman tables: a four-bit code for each DC size category, and a one-bit end-of-block code.
        (0xC4, bytes([0x00, 0, 0, 0, 9] + [0] * 12 + list(range(9)))),
        (0xC4, bytes([0x10, 1] + [0] * 15 + [0])),
        (
            0xDA,
            b"\4"
            + b"".join(bytes([component_id, 0]) for component_id in component_ids)
            + bytes([0, 63, 0]),
        ),
    ]
    scan = int(bits, 2).to_bytes(len(bits) // 8, "big").replace(b"\xff", b"\xff\0")
    return (
        b"\xff\xd8"
        + b"".join(encode_jpeg_segment(*segment) for segment in segments)
        + scan
        + b"\xff\xd9"
    )
