-- patients without those whose first name starts with 'Ey', ASCII letters compared without case.
SELECT id, first_name, last_name, gender, age, country FROM patients
WHERE first_name IS NULL
   OR translate(substring(first_name, 1, 2), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz') <> 'ey'
