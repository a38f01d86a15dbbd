"""Small hand-made tables for golden tests.

All names, addresses and dates below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from lapsewatch.sources import schemas as S
from lapsewatch.sources.tables import Tables

D = dt.date

CONTACTS = [
    (1, "Ana Rivera", "rivera@example.org"),
    (2, "Bo Chen", "chen@example.org"),
    (3, "Cy Chenoweth", "chen@example.org"),
    (4, "Di Okafor", "okafor@example.org"),
    (5, "Ed Novak", "novak@example.org"),
]

PERSONS = [
    (10, "Ana Rivera", 1),
    (11, "Luz Rivera", 1),
    (20, "Bo Chen", 2),
    (30, "Cy Chenoweth", 3),
    (40, "Di Okafor", 4),
    (50, "Flo Marsh", None),
]

DOCUMENTS = [
    (100, 10, "Residence Card", D(2024, 5, 29), None, None, False),
    (101, 10, "U.S. Passport", D(2024, 8, 15), None, None, False),
    (102, 11, "Driver's License", D(2024, 6, 2), D(2024, 5, 25), 30, False),
    (103, 11, "Residence Card", D(2024, 6, 21), D(2024, 5, 29), 30, False),
    (104, 20, "Residence Card", D(2024, 7, 1), D(2024, 5, 2), 60, False),
    (105, 30, "U.S. Passport", D(2024, 7, 16), D(2024, 4, 17), 90, False),
    (106, 40, "National Health Insurance Card", D(2024, 8, 30), None, None, False),
    (107, 40, "U.S. Passport", None, None, None, False),
    (108, 50, "Residence Card", D(2024, 6, 5), None, None, False),
    (109, None, "Residence Card", D(2024, 6, 5), None, None, False),
]


def tables(spark, contacts=None, persons=None, documents=None) -> Tables:
    return Tables(
        spark.createDataFrame(contacts if contacts is not None else CONTACTS, S.CONTACTS),
        spark.createDataFrame(persons if persons is not None else PERSONS, S.PERSONS),
        spark.createDataFrame(documents if documents is not None else DOCUMENTS, S.DOCUMENTS))


def write_tables(spark, folder: str, t: Tables) -> str:
    from lapsewatch.sources.tables import write_tables as w
    return w(t, folder)
