"""Order of the names on a book's credit line."""

from shelfwise.operators.lending import book_credits


def test_other_roles_come_after_the_listed_ones(spark):
    roles = ["illustrator", None, "translator", "editor", "co-author", "primary"]
    links = spark.createDataFrame([(1, i, r) for i, r in enumerate(roles)], "book_id long, author_id long, author_role string")
    authors = spark.createDataFrame([(i, "A", str(i)) for i in range(6)], "author_id long, first_name string, last_name string")
    line = book_credits(links, authors).first()
    assert [name[-1] for name in line.credits.split("; ")] == ["5", "4", "3", "2", "0", "1"]
