import io
import zipfile

from ratings_lakehouse.sources.archives import extract_csv_member


def test_very_long_title_is_read_whole(spark):
    # A made-up archive with one title of 300,000 characters.
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("drop-1/movies.csv", "movieId,title,genres\n1," + "x" * 300_000 + ",Drama\n")
    archives = spark.createDataFrame([("drop-1.zip", bytearray(packed.getvalue()))], "path string, content binary")
    row = extract_csv_member(archives, "movies.csv", ["movieId", "title", "genres"]).first()
    assert (row.movieId, len(row.title), row.genres) == ("1", 300_000, "Drama")
