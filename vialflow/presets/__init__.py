"""The jobs with their settings filled in, each a function of a session and a folder of tables.

The dates are those of the copy of the booking database that the library is checked and timed
against, which makes every run repeatable. Whatever a preset writes goes to a new scratch folder in
shared storage, and it returns what it reads back from there.
"""

from datetime import date, datetime

COPIED_AT = datetime(2025, 2, 28, 15)
RUN_DATE = date(2025, 2, 28)
