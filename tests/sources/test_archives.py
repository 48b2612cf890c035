import zipfile

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_fetch_record, frame, make_zip_bytes
from wickline.sources.archives import archive_lines, iter_text_chunks


def test_line_numbers_continue_across_chunks(spark):
    lines = [
        "" if line_no % 1_000 == 0 else f"{line_no},é{'x' * 90}"
        for line_no in range(1, 30_001)
    ]
    body = make_zip_bytes("\r\n".join(lines))
    assert len(list(iter_text_chunks(body))) > 2
    lines_df = archive_lines(
        frame(spark, "archives", [make_fetch_record(1, body)])
    ).select("line_no", "line_text")
    assert sorted(map(tuple, lines_df.collect())) == [
        (line_no, text) for line_no, text in enumerate(lines, 1) if text
    ]


def test_very_long_line_is_not_treated_as_corruption():
    length = 2**28 + 2**21
    chunks = iter_text_chunks(
        make_zip_bytes(b"x" * length + b"\nlast", compression=zipfile.ZIP_STORED)
    )
    assert [(first_line, len(text)) for first_line, text in chunks] == [
        (1, length + 1),
        (2, 4),
    ]


def test_trailing_corruption_rejects_entire_member():
    # Simulate corruption: the last bytes no longer match the checksum.
    body = make_zip_bytes(
        "sound\n" * 500_000 + "tail", compression=zipfile.ZIP_STORED
    ).replace(b"tail", b"fail")
    assert list(iter_text_chunks(body)) == [(None, None)]


@given(
    st.sampled_from(
        [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
    ),
    st.data(),
)
@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
def test_single_byte_corruption_never_raises_or_alters_text(compression, data):
    body = bytearray(make_zip_bytes("1,2,3\n" * 5, compression=compression))
    # Simulate corruption of one byte, anywhere in the archive.
    body[data.draw(st.integers(0, len(body) - 1))] = data.draw(st.integers(0, 255))
    assert list(iter_text_chunks(bytes(body))) in ([(None, None)], [(1, "1,2,3\n" * 5)])
