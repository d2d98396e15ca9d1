SELECT
    row_no,
    if(regexp_full_match(typed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(typed AS DOUBLE), 0) AS credit
FROM (SELECT row_no, trim(credit_value, $SPACE) AS typed FROM course_info)
