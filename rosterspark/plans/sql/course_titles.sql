SELECT
    course_code,
    title,
    if(length(title) > 100, regexp_replace(left(title, 97), ' [^ ]*\z', '') || '...', title) AS short_title
FROM course_info
WHERE course_code <> '' AND title <> ''
QUALIFY row_number() OVER (PARTITION BY course_code ORDER BY row_no) = 1
