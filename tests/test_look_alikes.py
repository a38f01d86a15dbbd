"""Look-alike searches on a few rows; all names and addresses are made up for the tests."""

from lapsewatch.operators.similar import similar_texts

CONTACTS = [(1, "Ana Rivera", "ana@post.example"), (2, "Bo Chen", "bo@post.example")]
PERSONS = [(10, "Lia Rivera", 1), (11, "Max Chen", 2)]
LINES = [(1, 1, "Ana Rivera", "Rivera", "ana@post.example", "Lia Rivera"),  # settled
         (2, 1, "Eva Rivera", "Rivera", "eva@mail.example", "Tom Rivera"),  # a contact's last name
         (3, 1, "Ida Olsen", "Olsen", "o@post.example", "Ole Olsen"),  # the end of an address
         (4, 1, "Uwe Kurz", "Kurz", "uwe@mail.example", "Max Chen"),  # a person's name
         (5, 1, "Kim Lund", "Lund", "kim@mail.example", "Pia Lund")]  # nothing alike


def tables(spark):
    lines = spark.createDataFrame(LINES, "submission_id long, line_no int, contact_name string, "
                                  "contact_last_name string, contact_email string, person_name string")
    return (lines.selectExpr("*", "CAST(NULL AS LONG) household_contact_id", "CAST(NULL AS LONG) personal_id"),
            spark.createDataFrame(CONTACTS, "household_contact_id long, name string, email string"),
            spark.createDataFrame(PERSONS, "personal_id long, name string, household_contact_id long"))


def test_listed_texts_are_not_broadcast(spark, capsys):
    texts = spark.range(3).selectExpr("CAST(id AS STRING) AS text")
    similar_texts(texts, texts).explain()
    assert "Broadcast" not in capsys.readouterr().out
