-- An expression over dob and age_on.
year(age_on) - year(dob) + CASE
    WHEN dob <= age_on AND strftime(age_on, '%m-%d') < strftime(dob, '%m-%d') THEN -1
    WHEN dob > age_on AND strftime(age_on, '%m-%d') > strftime(dob, '%m-%d') THEN 1
    ELSE 0
END
