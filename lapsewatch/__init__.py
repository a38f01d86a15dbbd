"""lapsewatch: document-expiry alerting and household intake as Spark jobs.

The package keeps three normalised tables -- household contacts, the people
of each household and their dated documents -- and runs two kinds of work on
them:

* the alert cycle: find the documents due a 90-, 60-, 30-day or past-due
  alert, build one digest per recipient address, write an outbox and write
  the next document state (``lapsewatch.plans.alerts``);
* intake: validate submitted household forms, match them against stored
  records, insert, update and upsert, then check integrity
  (``lapsewatch.plans.intake`` and ``lapsewatch.streaming``).

Every operator is a ``DataFrame -> DataFrame`` function or a ``Column``
builder; nothing is collected to the driver.
"""

DEFAULT_AS_OF = "2024-06-01"
