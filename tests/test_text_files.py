"""Loading tables from text files, with small files made up for the test."""

from quarry.sources import text
from quarry.streaming import words


def test_films_keep_odd_texts(spark, scratch):
    flags = "|".join("1" + "0" * (text.GENRES - 1))
    with open(f"{scratch}/films", "w", newline="") as out:
        out.write(f'1|"A ""b"" | \\ c\r\nd"||""| x |{flags}\n2|plain|01-Jan-1995|||{flags}\n')
    first, second = text.load_films(spark, scratch).orderBy("movie_id").collect()
    assert first[1:5] == ('A "b" | \\ c\r\nd', None, "", " x ")
    assert second[1:5] == ("plain", "01-Jan-1995", None, None)
    assert first["genre_flags"] == [1] + [0] * (text.GENRES - 1)


def test_rating_lines_are_loaded_or_set_aside(spark, scratch):
    with open(f"{scratch}/ratings", "w") as out:
        out.write("1::2::3::\n1::2::3::\n1::2::3::9\n1::2::x::9\n1::2::3\n1::2::3::4::5\n")
    assert sorted(map(tuple, text.load_ratings(spark, scratch).fillna(0).collect())) == [(1, 2, 3.0, 0)] * 2 + [(1, 2, 3.0, 9)]
    assert text.invalid_rating_lines(spark, scratch).count() == 3


def test_word_counts_go_on_after_a_stop(spark, scratch):
    for name, lines in (("a", "One two\u2003TWO\n\n"), ("b", "two, one\n")):
        with open(f"{scratch}/{name}.txt", "w") as out:
            out.write(lines)
        counts = words.run_word_counts(spark, f"{scratch}/*.txt", f"{scratch}/out")
    assert {tuple(r) for r in words.read_word_counts(spark, counts).collect()} == {("one", 2), ("two", 2), ("two,", 1)}
