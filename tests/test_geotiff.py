"""TIFF reading checked on bytes assembled by hand from the TIFF 6.0 layout, and round trips."""

import struct
import zlib

import numpy as np
import pytest

from gridwarp.sources import geotiff as G


def hand_tiff(order=">", compress=False, planar=1):
    """A 3 x 2 two-band uint16 strip image with GeoTIFF tags, built field by field."""
    e = order
    width, height, bands = 3, 2, 2
    data = np.arange(width * height * bands, dtype=">u2" if e == ">" else "<u2")
    if planar == 1:
        strip = data.reshape(height, width, bands).tobytes()
        strips = [strip]
    else:
        strips = [data[: width * height].tobytes(), data[width * height:].tobytes()]
    if compress:
        strips = [zlib.compress(s) for s in strips]
    entries = []

    def add(tag, typ, values):
        entries.append((tag, typ, values))

    add(256, 3, [width]); add(257, 3, [height]); add(258, 3, [16, 16]); add(259, 3, [8 if compress else 1])
    add(262, 3, [1]); add(277, 3, [bands]); add(278, 3, [height]); add(284, 3, [planar]); add(339, 3, [1, 1])
    add(33550, 12, [30.0, 30.0, 0.0]); add(33922, 12, [0.0, 0.0, 0.0, 500000.0, 4000000.0, 0.0])
    add(34735, 3, [1, 1, 0, 3, 1024, 0, 1, 1, 1025, 0, 1, 1, 3072, 0, 1, 32633])
    add(42113, 2, b"7\x00")
    codes = {3: "H", 4: "I", 12: "d"}
    n_entries = len(entries) + 2
    ifd_at = 8
    extra_at = ifd_at + 2 + 12 * n_entries + 4
    extra = b""
    out_entries = []
    for tag, typ, values in entries:
        raw = values if typ == 2 else struct.pack(e + codes[typ] * len(values), *values)
        count = len(values)
        if len(raw) <= 4:
            out_entries.append(struct.pack(e + "HHI", tag, typ, count) + raw.ljust(4, b"\x00"))
        else:
            out_entries.append(struct.pack(e + "HHII", tag, typ, count, extra_at + len(extra)))
            extra += raw
    data_at = extra_at + len(extra) + 8 * len(strips)
    offsets, pos = [], data_at
    for s in strips:
        offsets.append(pos)
        pos += len(s)
    off_at = extra_at + len(extra)
    extra += struct.pack(e + "I" * len(strips), *offsets) + struct.pack(e + "I" * len(strips), *[len(s) for s in strips])
    if len(strips) == 1:
        out_entries.append(struct.pack(e + "HHII", 273, 4, 1, offsets[0]))
        out_entries.append(struct.pack(e + "HHII", 279, 4, 1, len(strips[0])))
    else:
        out_entries.append(struct.pack(e + "HHII", 273, 4, 2, off_at))
        out_entries.append(struct.pack(e + "HHII", 279, 4, 2, off_at + 8))
    out_entries.sort(key=lambda b: struct.unpack(e + "H", b[:2])[0])
    head = (b"MM\x00*" if e == ">" else b"II*\x00") + struct.pack(e + "I", ifd_at)
    ifd = struct.pack(e + "H", n_entries) + b"".join(out_entries) + struct.pack(e + "I", 0)
    return head + ifd + extra + b"".join(strips)


@pytest.mark.parametrize("order", [">", "<"])
@pytest.mark.parametrize("compress", [False, True])
@pytest.mark.parametrize("planar", [1, 2])
def test_hand_built_tiff(order, compress, planar):
    buf = hand_tiff(order, compress, planar)
    h = G.read_header(buf)
    assert (h.width, h.height, h.band_count, h.dtype, h.crs, h.nodata) == (3, 2, 2, "uint16", "EPSG:32633", 7.0)
    assert h.transform == (30.0, 0.0, 500000.0, 0.0, -30.0, 4000000.0)
    assert h.interleave == ("pixel" if planar == 1 else "band")
    px = G.read_pixels(buf, h)
    if planar == 1:
        expected = np.arange(12).reshape(2, 3, 2).transpose(2, 0, 1)
    else:
        expected = np.arange(12).reshape(2, 2, 3)
    assert np.array_equal(px, expected)


def test_truncated_and_foreign_bytes_are_rejected():
    buf = hand_tiff(">", True, 1)
    with pytest.raises(G.TiffError):
        G.read_pixels(buf[:-5])
    with pytest.raises(G.TiffError):
        G.read_header(b"<PAMDataset/>")


@pytest.mark.parametrize("dtype", ["uint8", "uint16", "int16", "uint32", "int32", "float32", "float64"])
def test_round_trip_all_types(dtype):
    rng = np.random.default_rng(3)
    arr = (rng.uniform(0, 200, size=(2, 300, 270))).astype(dtype)
    tags = {"units": "mm/day ", "DESCRIPTION": "rév 2 & <x>"}
    buf = G.encode(arr, dtype, "EPSG:4326", (0.5, 0.0, -180.0, 0.0, -0.5, 90.0), 0.0 if dtype[0] == "u" else -1.0, tags)
    h = G.read_header(buf)
    assert (h.dtype, h.band_count, h.width, h.height, h.compress, h.tiled, h.tags) == (dtype, 2, 270, 300, "deflate", True, tags)
    assert np.array_equal(G.read_pixels(buf, h), arr)
