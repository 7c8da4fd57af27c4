"""A search reads few postings of its words, and odd searches have a defined result."""

from pyspark.sql import functions as F

from compare import data_dir
from thermoflow.operators.search import needed_levels, search_index, write_index
from thermoflow.session import read_table


def test_low_weights_of_a_frequent_word_are_not_read():
    def row(level, postings):
        return {"level": level, "postings": postings, "least": level / 32, "most": (level + 0.9) / 32}

    levels = {"often": [row(n, 1000) for n in range(5, 60)], "rare": [row(40, 20)]}
    assert needed_levels(levels, {"often": 0.1, "rare": 9.0}, 10) == {"often": 5, "rare": 40}
    assert needed_levels({"often": levels["often"]}, {"often": 0.1}, 10) == {"often": 59}


def test_searches_without_words_or_matches(spark, tmp_path):
    index = str(tmp_path / "index")
    lines = read_table(spark, data_dir("sf0.001"), "word_lines")
    write_index(lines, index)
    assert search_index(spark, index, ["", "  ", "no-such-word"]).count() == 0
    twice, once = (search_index(spark, index, [s], 3).drop("search").collect() for s in ("ka ka", "ka"))
    assert sorted(twice) == sorted(once) and len(once) == 3
    write_index(lines.where(F.lit(False)), str(tmp_path / "empty"))
    assert search_index(spark, str(tmp_path / "empty"), ["ka"]).count() == 0
