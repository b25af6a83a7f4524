"""Text compression codecs that Spark's text reader and writer accept by class name."""

from __future__ import annotations

# Short codec names and the Hadoop codec classes that implement them.  LZOP writes
# ``.lzo`` files with a header and checksummed blocks; raw LZO writes ``.lzo_deflate``
# block streams.  Both come with Spark's own dependencies.
CODEC_CLASSES = {
    "none": None,
    "lzo": "io.airlift.compress.lzo.LzoCodec",
    "lzop": "io.airlift.compress.lzo.LzopCodec",
    "gzip": "org.apache.hadoop.io.compress.GzipCodec",
    "bzip2": "org.apache.hadoop.io.compress.BZip2Codec",
    "lz4": "org.apache.hadoop.io.compress.Lz4Codec",
    "snappy": "org.apache.hadoop.io.compress.SnappyCodec",
    "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
}

# File extensions the codecs give their output.
CODEC_EXTENSIONS = {
    "none": "", "lzo": ".lzo_deflate", "lzop": ".lzo", "gzip": ".gz", "bzip2": ".bz2",
    "lz4": ".lz4", "snappy": ".snappy", "deflate": ".deflate",
}

# Registering every codec makes the reader pick one by file extension, so an LZO
# file is never read as plain bytes.
READ_OPTIONS = {
    "io.compression.codecs": ",".join(c for c in CODEC_CLASSES.values() if c),
}


def codec_class(codec: str) -> str | None:
    try:
        return CODEC_CLASSES[codec]
    except KeyError:
        raise ValueError(f"unknown codec {codec!r}; use one of {sorted(CODEC_CLASSES)}") from None


def write_options(codec: str) -> dict[str, str]:
    """Writer options for ``codec`` (empty for plain text)."""
    cls = codec_class(codec)
    return {"compression": cls} if cls else {}
