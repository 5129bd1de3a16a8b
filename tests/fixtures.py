"""Small invented panels whose answers are known by hand.

All rows are made up for the tests; names and counts are not real data.
'' is the empty string and ' ' one space: both mark aggregate rows.
"""

import datetime as dt

from epiframe.sources import schemas

D = dt.date

OUTCOME_ROWS = [
    ("North America", "United States", D(2021, 1, 1), 1000, 0, 0, 0, None),
    ("North America", "United States", D(2021, 1, 2), 1000, 90, 90, 9, 9),
    ("North America", "United States", D(2021, 1, 3), 1000, 200, 110, 10, 1),
    ("North America", "Canada", D(2021, 1, 1), 400, 100, 100, 4, 4),
    ("North America", "Canada", D(2021, 1, 2), 400, 80, -20, 3, -1),
    ("Europe", "Zeroland", D(2021, 1, 1), 0, 20, 20, 2, 2),
    ("Asia", "Nullland", D(2021, 1, 1), None, None, None, None, None),
    ("", "World", D(2021, 1, 3), 8000000000, 300, 300, 15, 15),
    (" ", "North America", D(2021, 1, 3), 1400, 280, 280, 13, 13),
    ("", "Oceania", D(2021, 1, 3), 1000, 70, 70, 7, 7),
    (None, "Europe", D(2021, 1, 1), 500, 20, 20, 2, 2),
    ("", "European Union", D(2021, 1, 1), 250, 20, 20, 2, 2),
    ("", "International", D(2021, 1, 1), None, 30, 30, 1, 1),
]

VACCINATION_ROWS = [
    ("United States", D(2021, 1, 1), None),
    ("United States", D(2021, 1, 2), 600),
    ("United States", D(2021, 1, 3), 500),
    ("Canada", D(2020, 12, 31), 99),
    ("Canada", D(2021, 1, 1), 10),
    ("Canada", D(2021, 1, 1), 30),
    ("Canada", D(2021, 1, 2), None),
    ("Zeroland", D(2021, 1, 1), 5),
    ("World", D(2021, 1, 3), 4000000000),
    ("Europe", D(2021, 1, 1), 5),
]


def outcomes(spark, rows=OUTCOME_ROWS):
    return spark.createDataFrame(rows, schemas.OUTCOMES)


def vaccinations(spark, rows=VACCINATION_ROWS):
    return spark.createDataFrame(rows, schemas.VACCINATIONS)
