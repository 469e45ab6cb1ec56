-- Standardized gender, plausible birth year and city per member.
SELECT member_id,
       CASE WHEN upper(trim(gender)) IN ('F', 'FEMALE', '女') THEN 'F'
            WHEN upper(trim(gender)) IN ('M', 'MALE', '男') THEN 'M' ELSE 'U' END AS gender,
       CASE WHEN birth_year BETWEEN 1920 AND 2010 THEN birth_year END AS birth_year,
       nullif(upper(trim(city)), '') AS city
FROM members
