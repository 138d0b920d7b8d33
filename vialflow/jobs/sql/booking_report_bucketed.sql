-- How the tables are stored makes no difference to the report.
${booking_report}
