"""Small document tables with odd rows, made up for the tests."""

SCHEMA = "doc_id long, text string, lang string, source string, row int, name string"
LONG = " ".join(f"word{i % 977} und{i % 31}" for i in range(30_000))

ODD = [
    (1, "Ein Haus am See, alt und leer.", "de", "a", 9, "x"),
    (2, "Ein Haus am See, alt und leer.", "de", "a", 9, "x"),
    (2, "Ein Haus am See, alt und leer.", "de", "a", 9, "x"),
    (2, "another text under the same id", "en", "b", None, None),
    (None, "a text without an id", "en", None, 1, "y"),
    (None, "Ein Haus am See, alt und leer.", None, None, 1, "y"),
    (3, None, "en", "b", 1, "y"),
    (4, "", "en", "b", 1, "y"),
    (5, " \t\n ", "fr", "b", 1, "y"),
    (6, "12345 !? 678", None, "c", 1, "y"),
    (7, LONG, "en", "c", 1, "y"),
    (8, LONG, "en", "c", 1, "y"),
    (9, LONG[:-1] + "x", "en", "é", 1, "y"),
    (10, "Один дом у озера 🏠 пуст", "ru", "é", 1, "y"),
]


def documents(spark, rows=ODD):
    """The rows as a stored table, as the operators expect."""
    from ledgerlake.sources.tables import materialize

    return materialize(spark.createDataFrame(rows, SCHEMA).repartition(3))
