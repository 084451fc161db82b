"""GeoTIFF bytes to arrays and back, run inside Spark tasks.

Scope: classic TIFF (TIFF 6.0) and BigTIFF in either byte order; strips or tiles; chunky or
planar bands; no compression or deflate, with or without horizontal
differencing; the seven pixel types uint8, uint16, int16, uint32, int32, float32
and float64; georeferencing from the GeoTIFF pixel-scale, tiepoint (or
transformation) and key-directory tags; dataset metadata from the GDAL metadata
XML tag (42112) and nodata from the GDAL nodata tag (42113).  Anything else
raises :class:`TiffError` with a reason, so callers can quarantine the file.
"""

from __future__ import annotations

import math
import re
import struct
import zlib
from dataclasses import dataclass, field

import numpy as np


class TiffError(ValueError):
    """The bytes are not a GeoTIFF this reader supports; the message says why."""


# TIFF field types: (struct code, size in bytes).
_TYPES = {1: ("B", 1), 2: ("s", 1), 3: ("H", 2), 4: ("I", 4), 5: ("I", 4), 6: ("b", 1), 7: ("B", 1),
          8: ("h", 2), 9: ("i", 4), 10: ("i", 4), 11: ("f", 4), 12: ("d", 8), 16: ("Q", 8), 17: ("q", 8), 18: ("Q", 8)}

# Pixel types by (bits per sample, sample format).
DTYPES = {(8, 1): "uint8", (16, 1): "uint16", (16, 2): "int16", (32, 1): "uint32", (32, 2): "int32",
          (32, 3): "float32", (64, 3): "float64"}
DTYPE_CODES = {v: k for k, v in DTYPES.items()}
INTEGER_TYPES = ("uint8", "uint16", "int16", "uint32", "int32")

COMPRESSION_NONE, COMPRESSION_DEFLATE, COMPRESSION_ADOBE_DEFLATE = 1, 8, 32946
COMPRESSION_NAMES = {1: "none", 5: "lzw", 7: "jpeg", 8: "deflate", 32946: "deflate", 32773: "packbits"}

# Tag numbers used here.
NEW_SUBFILE_TYPE = 254
IMAGE_WIDTH, IMAGE_LENGTH, BITS_PER_SAMPLE, COMPRESSION, PHOTOMETRIC = 256, 257, 258, 259, 262
STRIP_OFFSETS, SAMPLES_PER_PIXEL, ROWS_PER_STRIP, STRIP_BYTE_COUNTS = 273, 277, 278, 279
PLANAR_CONFIG, PREDICTOR, TILE_WIDTH, TILE_LENGTH, TILE_OFFSETS, TILE_BYTE_COUNTS = 284, 317, 322, 323, 324, 325
SAMPLE_FORMAT = 339
MODEL_PIXEL_SCALE, MODEL_TIEPOINT, MODEL_TRANSFORMATION = 33550, 33922, 34264
GEO_KEY_DIRECTORY, GEO_DOUBLE_PARAMS, GEO_ASCII_PARAMS = 34735, 34736, 34737
GDAL_METADATA, GDAL_NODATA = 42112, 42113

# GeoTIFF keys.
GT_MODEL_TYPE, GT_RASTER_TYPE, GEOGRAPHIC_TYPE, PROJECTED_CS_TYPE = 1024, 1025, 2048, 3072
USER_DEFINED = 32767

_ITEM = re.compile(r"<Item\s+([^>]*?)>(.*?)</Item>", re.S)
_ATTR = re.compile(r'(\w+)\s*=\s*"([^"]*)"')
_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&"))


@dataclass
class Header:
    width: int
    height: int
    band_count: int
    dtype: str
    crs: str | None
    transform: tuple[float, float, float, float, float, float]
    nodata: float | None
    tags: dict[str, str]
    compress: str
    tiled: bool
    block_width: int
    block_height: int
    interleave: str
    byte_order: str = "<"
    predictor: int = 1
    offsets: list[int] = field(default_factory=list)
    counts: list[int] = field(default_factory=list)
    compression: int = 1


def _unescape(text: str) -> str:
    for src, dst in _ENTITIES:
        text = text.replace(src, dst)
    return text


def _escape(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;")


def parse_metadata_xml(xml: str) -> dict[str, str]:
    """Dataset-level items of a GDAL metadata document, names and values exactly as stored."""
    tags: dict[str, str] = {}
    for attrs, value in _ITEM.findall(xml):
        a = dict(_ATTR.findall(attrs))
        if "name" not in a or "sample" in a or a.get("domain"):
            continue
        tags[_unescape(a["name"])] = _unescape(value)
    return tags


def metadata_xml(tags: dict[str, str]) -> str:
    items = "".join(f'<Item name="{_escape(k)}">{_escape(v)}</Item>' for k, v in tags.items())
    return f"<GDALMetadata>{items}</GDALMetadata>"


def _read_ifd(buf: bytes, e: str) -> dict[int, tuple]:
    if len(buf) < 8:
        raise TiffError("file shorter than a TIFF header")
    magic = struct.unpack(e + "H", buf[2:4])[0]
    if magic not in (42, 43):
        raise TiffError("bad TIFF magic number")
    # BigTIFF has eight bytes where the classic format has four, and a longer entry count.
    word, word_size, short, short_size, first = ("Q", 8, "Q", 8, 8) if magic == 43 else ("I", 4, "H", 2, 4)
    entry = 4 + 2 * word_size
    if len(buf) < first + word_size:
        raise TiffError("file shorter than a TIFF header")
    off = struct.unpack(e + word, buf[first:first + word_size])[0]
    if off + short_size > len(buf):
        raise TiffError("truncated: first IFD lies past the end of the file")
    n = struct.unpack(e + short, buf[off:off + short_size])[0]
    off += short_size
    if off + entry * n > len(buf):
        raise TiffError("truncated: IFD entries past the end of the file")
    entries = buf[off:off + entry * n]
    tags: dict[int, tuple] = {}
    for i in range(n):
        tag, typ, count = struct.unpack(e + "HH" + word, entries[entry * i:entry * (i + 1) - word_size])
        value = entries[entry * (i + 1) - word_size:entry * (i + 1)]
        if typ not in _TYPES:
            continue
        code, size = _TYPES[typ]
        total = size * count * (2 if typ in (5, 10) else 1)
        if total <= word_size:
            data = value[:total]
        else:
            vo = struct.unpack(e + word, value)[0]
            if vo + total > len(buf):
                raise TiffError(f"truncated: tag {tag} data past the end of the file")
            data = buf[vo:vo + total]
        if typ == 2:
            tags[tag] = (data.split(b"\x00", 1)[0] if b"\x00" in data else data,)
        elif typ in (5, 10):
            raw = struct.unpack(e + code * (2 * count), data)
            tags[tag] = tuple(raw[k] / raw[k + 1] if raw[k + 1] else math.nan for k in range(0, len(raw), 2))
        else:
            tags[tag] = struct.unpack(e + code * count, data)
    return tags


def _geokeys(tags: dict[int, tuple]) -> dict[int, int]:
    d = tags.get(GEO_KEY_DIRECTORY)
    if not d or len(d) < 4:
        return {}
    keys = {}
    for k in range(d[3]):
        base = 4 + 4 * k
        if base + 3 >= len(d):
            break
        key, loc, _count, value = d[base:base + 4]
        if loc == 0:
            keys[key] = value
    return keys


def read_header(buf: bytes) -> Header:
    """Parse the first image's header and georeferencing; raise TiffError when unusable."""
    if buf[:2] == b"II":
        e = "<"
    elif buf[:2] == b"MM":
        e = ">"
    else:
        raise TiffError("not a TIFF file")
    tags = _read_ifd(buf, e)
    try:
        width, height = tags[IMAGE_WIDTH][0], tags[IMAGE_LENGTH][0]
    except KeyError as exc:
        raise TiffError("missing image size") from exc
    spp = tags.get(SAMPLES_PER_PIXEL, (1,))[0]
    bits = tags.get(BITS_PER_SAMPLE, (1,) * spp)
    fmts = tags.get(SAMPLE_FORMAT, (1,) * spp)
    if len(set(bits)) != 1 or len(set(fmts)) != 1:
        raise TiffError("bands of different pixel types are not supported")
    dtype = DTYPES.get((bits[0], fmts[0]))
    if dtype is None:
        raise TiffError(f"unsupported pixel type: {bits[0]} bits, sample format {fmts[0]}")
    compression = tags.get(COMPRESSION, (1,))[0]
    if compression not in (COMPRESSION_NONE, COMPRESSION_DEFLATE, COMPRESSION_ADOBE_DEFLATE):
        raise TiffError(f"unsupported compression {COMPRESSION_NAMES.get(compression, compression)}")
    predictor = tags.get(PREDICTOR, (1,))[0]
    if predictor not in (1, 2):
        raise TiffError(f"unsupported predictor {predictor}")
    planar = tags.get(PLANAR_CONFIG, (1,))[0]
    tiled = TILE_WIDTH in tags
    if tiled:
        bw, bh = tags[TILE_WIDTH][0], tags[TILE_LENGTH][0]
        offsets, counts = tags.get(TILE_OFFSETS), tags.get(TILE_BYTE_COUNTS)
    else:
        bw = width
        bh = min(tags.get(ROWS_PER_STRIP, (height,))[0], height)
        offsets, counts = tags.get(STRIP_OFFSETS), tags.get(STRIP_BYTE_COUNTS)
    if not offsets or not counts:
        raise TiffError("missing strip or tile offsets")
    keys = _geokeys(tags)
    code = keys.get(PROJECTED_CS_TYPE)
    if code in (None, 0, USER_DEFINED):
        code = keys.get(GEOGRAPHIC_TYPE)
    crs = f"EPSG:{code}" if code not in (None, 0, USER_DEFINED) else None
    if MODEL_TRANSFORMATION in tags:
        m = tags[MODEL_TRANSFORMATION]
        transform = (m[0], m[1], m[3], m[4], m[5], m[7])
    elif MODEL_PIXEL_SCALE in tags and MODEL_TIEPOINT in tags:
        sx, sy = tags[MODEL_PIXEL_SCALE][:2]
        i, j, _k, x, y = tags[MODEL_TIEPOINT][:5]
        transform = (sx, 0.0, x - i * sx, 0.0, -sy, y + j * sy)
    else:
        raise TiffError("no georeferencing")
    nodata = None
    if GDAL_NODATA in tags:
        text = tags[GDAL_NODATA][0].decode("ascii", "replace").strip()
        try:
            value = float(text)
        except ValueError as exc:
            raise TiffError(f"unreadable nodata {text!r}") from exc
        if dtype in INTEGER_TYPES and math.isfinite(value):
            value = float(math.trunc(value))
        elif dtype == "float32":
            value = float(np.float32(value))
        nodata = value
    meta = {}
    if GDAL_METADATA in tags:
        meta = parse_metadata_xml(tags[GDAL_METADATA][0].decode("utf-8", "replace"))
    return Header(
        width=width, height=height, band_count=spp, dtype=dtype, crs=crs, transform=tuple(float(v) for v in transform),
        nodata=nodata, tags=meta, compress="none" if compression == 1 else "deflate", tiled=tiled,
        block_width=bw, block_height=bh, interleave="band" if planar == 2 else "pixel", byte_order=e,
        predictor=predictor, offsets=list(offsets), counts=list(counts), compression=compression,
    )


def check_blocks(buf: bytes, h: Header) -> None:
    """Cheap structural check: every strip or tile the image needs lies inside the file.

    Catches truncated files without decompressing anything; corrupt compressed
    data is only found when the pixels are decoded.
    """
    planes = h.band_count if h.interleave == "band" else 1
    needed = planes * -(-h.width // h.block_width) * -(-h.height // h.block_height)
    if len(h.offsets) < needed or len(h.counts) < needed:
        raise TiffError("fewer strips or tiles than the image needs")
    size = len(buf)
    for off, cnt in zip(h.offsets[:needed], h.counts[:needed]):
        if off + cnt > size:
            raise TiffError("truncated: pixel data past the end of the file")


def decode_block(
    raw: bytes, dtype: str, byte_order: str, compression: int, predictor: int, rows: int, cols: int, samples: int
) -> np.ndarray:
    """The pixels of one stored strip or tile, (rows, cols, samples)."""
    if compression != COMPRESSION_NONE:
        try:
            raw = zlib.decompress(raw)
        except zlib.error as exc:
            raise TiffError(f"corrupt deflate data: {exc}") from exc
    dt = np.dtype(dtype).newbyteorder(byte_order)
    need = rows * cols * samples * dt.itemsize
    if len(raw) < need:
        raise TiffError("truncated: a strip or tile holds too few bytes")
    arr = np.frombuffer(raw[:need], dtype=dt).reshape(rows, cols, samples)
    if predictor == 2:
        arr = np.cumsum(arr, axis=1, dtype=dt)
    return arr


def _block(buf: bytes, h: Header, index: int, rows: int, cols: int, samples: int) -> np.ndarray:
    if index >= len(h.offsets) or index >= len(h.counts):
        raise TiffError("fewer strips or tiles than the image needs")
    off, cnt = h.offsets[index], h.counts[index]
    if off + cnt > len(buf):
        raise TiffError("truncated: pixel data past the end of the file")
    return decode_block(buf[off:off + cnt], h.dtype, h.byte_order, h.compression, h.predictor, rows, cols, samples)


def read_pixels(buf: bytes, h: Header | None = None) -> np.ndarray:
    """All bands as an array of shape (bands, height, width) in the file's pixel type."""
    if h is None:
        h = read_header(buf)
    out = np.empty((h.band_count, h.height, h.width), dtype=np.dtype(h.dtype))
    planes = h.band_count if h.interleave == "band" else 1
    spp = 1 if h.interleave == "band" else h.band_count
    bw, bh = h.block_width, h.block_height
    across = -(-h.width // bw)
    down = -(-h.height // bh)
    for p in range(planes):
        for br in range(down):
            for bc in range(across):
                idx = p * across * down + br * across + bc
                r0, c0 = br * bh, bc * bw
                if h.tiled:
                    blk = _block(buf, h, idx, bh, bw, spp)
                else:
                    rows = min(bh, h.height - r0)
                    blk = _block(buf, h, idx, rows, bw, spp)
                rr, cc = min(bh, h.height - r0), min(bw, h.width - c0)
                blk = blk[:rr, :cc, :]
                if planes > 1:
                    out[p, r0:r0 + rr, c0:c0 + cc] = blk[:, :, 0]
                else:
                    out[:, r0:r0 + rr, c0:c0 + cc] = np.moveaxis(blk, 2, 0)
    return out


# ---------------------------------------------------------------- writing

def compress_block(block: np.ndarray, dtype: str, level: int = 6) -> bytes:
    """Deflate one block of pixels (any shape) as little-endian values of ``dtype``."""
    return zlib.compress(np.ascontiguousarray(block, dtype=np.dtype(dtype).newbyteorder("<")).tobytes(), level)


def _entry(tag: int, typ: int, values) -> tuple[int, int, int, bytes]:
    code, size = _TYPES[typ]
    if typ == 2:
        data = values if isinstance(values, bytes) else values.encode("utf-8")
        if not data.endswith(b"\x00"):
            data += b"\x00"
        return tag, typ, len(data), data
    values = list(values)
    return tag, typ, len(values), struct.pack("<" + code * len(values), *values)


def geokey_directory(crs: str | None) -> list[int]:
    if not crs:
        return [1, 1, 0, 0]
    code = int(crs.split(":", 1)[1])
    geographic = code in (4326, 4269)
    keys = [(GT_MODEL_TYPE, 2 if geographic else 1), (GT_RASTER_TYPE, 1),
            (GEOGRAPHIC_TYPE if geographic else PROJECTED_CS_TYPE, code)]
    out = [1, 1, 0, len(keys)]
    for k, v in keys:
        out += [k, 0, 1, v]
    return out


def image_tags(
    width: int, height: int, band_count: int, dtype: str, crs: str | None, transform, nodata: float | None,
    tags: dict[str, str] | None, block_size: int = 256,
) -> list[tuple[int, int, int, bytes]]:
    """Directory entries of a tiled, deflate-compressed image, one plane per band, but for where its blocks lie."""
    bits, fmt = DTYPE_CODES[dtype]
    a, b, c, d, e, f = transform
    entries = [
        _entry(IMAGE_WIDTH, 4, [width]),
        _entry(IMAGE_LENGTH, 4, [height]),
        _entry(BITS_PER_SAMPLE, 3, [bits] * band_count),
        _entry(COMPRESSION, 3, [COMPRESSION_DEFLATE]),
        _entry(PHOTOMETRIC, 3, [1]),
        _entry(SAMPLES_PER_PIXEL, 3, [band_count]),
        _entry(PLANAR_CONFIG, 3, [2 if band_count > 1 else 1]),
        _entry(TILE_WIDTH, 3, [block_size]),
        _entry(TILE_LENGTH, 3, [block_size]),
        _entry(SAMPLE_FORMAT, 3, [fmt] * band_count),
        _entry(GEO_KEY_DIRECTORY, 3, geokey_directory(crs)),
    ]
    if b == 0 and d == 0:
        entries.append(_entry(MODEL_PIXEL_SCALE, 12, [a, -e, 0.0]))
        entries.append(_entry(MODEL_TIEPOINT, 12, [0.0, 0.0, 0.0, c, f, 0.0]))
    else:
        entries.append(_entry(MODEL_TRANSFORMATION, 12, [a, b, 0.0, c, d, e, 0.0, f, 0, 0, 0, 0, 0, 0, 0, 1.0]))
    if tags:
        entries.append(_entry(GDAL_METADATA, 2, metadata_xml(tags)))
    if nodata is not None:
        text = "nan" if math.isnan(nodata) else repr(float(nodata)) if dtype in ("float32", "float64") else str(int(nodata))
        entries.append(_entry(GDAL_NODATA, 2, text))
    return entries


def block_tags(offsets: np.ndarray, counts: np.ndarray) -> list[tuple[int, int, int, bytes]]:
    """Directory entries for where each block lies in a BigTIFF file, and how long it is."""
    return [(tag, 16, len(v), np.asarray(v, "<u8").tobytes()) for tag, v in ((TILE_OFFSETS, offsets), (TILE_BYTE_COUNTS, counts))]


def subfile_tag(reduced: bool) -> tuple[int, int, int, bytes]:
    """Whether an image is a reduced version of another one in the file."""
    return _entry(NEW_SUBFILE_TYPE, 4, [int(reduced)])


def big_start(directory_at: int) -> bytes:
    """The first 16 bytes of a BigTIFF file."""
    return b"II+\x00" + struct.pack("<HHQ", 8, 0, directory_at)


def big_directories(images: list[list[tuple[int, int, int, bytes]]], at: int) -> bytes:
    """The directories of a BigTIFF file's images, one linked to the next, to stand at byte ``at``."""
    out = bytearray()
    for k, entries in enumerate(images):
        data_at = at + len(out) + 8 + 20 * len(entries) + 8
        directory, data = bytearray(struct.pack("<Q", len(entries))), bytearray()
        for tag, typ, count, value in sorted(entries, key=lambda t: t[0]):
            if len(value) > 8:
                value, more = struct.pack("<Q", data_at + len(data)), value
                data += more + bytes(-len(more) % 8)
            directory += struct.pack("<HHQ", tag, typ, count) + value.ljust(8, b"\x00")
        following = data_at + len(data) if k + 1 < len(images) else 0
        out += directory + struct.pack("<Q", following) + data
    return bytes(out)


def assemble(
    width: int,
    height: int,
    band_count: int,
    dtype: str,
    crs: str | None,
    transform,
    nodata: float | None,
    tags: dict[str, str] | None,
    blocks: list[bytes],
    block_size: int = 256,
) -> bytes:
    """A tiled, deflate-compressed little-endian GeoTIFF from compressed blocks.

    ``blocks`` are ``block_size`` square tiles, band by band (planar layout), each in
    row-major tile order.
    """
    across, down = -(-width // block_size), -(-height // block_size)
    if len(blocks) != across * down * band_count:
        raise ValueError("block count does not match the raster size")
    entries = [
        *image_tags(width, height, band_count, dtype, crs, transform, nodata, tags, block_size),
        _entry(TILE_BYTE_COUNTS, 4, [len(x) for x in blocks]),
        None,  # tile offsets, filled below
    ]
    n = len(entries)
    ifd_size = 2 + 12 * n + 4
    extra_start = 8 + ifd_size
    # Lay out out-of-line tag data, then the blocks.
    extra_len = 0
    for ent in entries:
        if ent is not None and len(ent[3]) > 4:
            extra_len += len(ent[3]) + (len(ent[3]) & 1)
    offsets_len = 4 * len(blocks)
    offsets_pos = extra_start + extra_len
    data_start = offsets_pos + (offsets_len if offsets_len > 4 else 0)
    offsets, pos = [], data_start
    for blk in blocks:
        offsets.append(pos)
        pos += len(blk)
    if pos >= 2**32:
        raise ValueError("output exceeds 4 GiB; retile before encoding")
    entries[-1] = _entry(TILE_OFFSETS, 4, offsets)
    entries.sort(key=lambda t: t[0])
    head = bytearray(b"II*\x00" + struct.pack("<I", 8))
    ifd = bytearray(struct.pack("<H", n))
    extra = bytearray()
    tail = bytearray()
    for tag, typ, count, data in entries:
        if len(data) <= 4:
            ifd += struct.pack("<HHI", tag, typ, count) + data.ljust(4, b"\x00")
        elif tag == TILE_OFFSETS:
            ifd += struct.pack("<HHII", tag, typ, count, offsets_pos)
            tail = bytearray(data)
        else:
            ifd += struct.pack("<HHII", tag, typ, count, extra_start + len(extra))
            extra += data + (b"\x00" if len(data) & 1 else b"")
    ifd += struct.pack("<I", 0)
    return bytes(head + ifd + extra + tail) + b"".join(blocks)


def encode(
    pixels: np.ndarray,
    dtype: str,
    crs: str | None,
    transform,
    nodata: float | None,
    tags: dict[str, str] | None = None,
    block_size: int = 256,
) -> bytes:
    """Encode a (bands, height, width) array as one tiled deflate GeoTIFF."""
    bands, height, width = pixels.shape
    fill = 0 if nodata is None or (math.isnan(nodata) and dtype in INTEGER_TYPES) else nodata
    blocks = []
    constant: dict[bytes, bytes] = {}
    for band in range(bands):
        for r0 in range(0, height, block_size):
            for c0 in range(0, width, block_size):
                blk = np.full((block_size, block_size), fill, dtype=np.dtype(dtype))
                part = pixels[band, r0:r0 + block_size, c0:c0 + block_size]
                blk[: part.shape[0], : part.shape[1]] = part
                first = blk.flat[0]
                if (blk == first).all() or (np.isnan(first) and np.isnan(blk).all()):
                    # Uniform blocks (typically all fill) compress to the same bytes: do it once.
                    key = blk[:1, :1].tobytes()
                    if key not in constant:
                        constant[key] = compress_block(blk, dtype)
                    blocks.append(constant[key])
                else:
                    blocks.append(compress_block(blk, dtype))
    return assemble(width, height, bands, dtype, crs, transform, nodata, tags, blocks, block_size)
