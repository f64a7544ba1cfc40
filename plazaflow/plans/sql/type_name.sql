-- The column "operation_type" of the enclosing query, as insights count it.
SELECT regexp_replace(regexp_replace(operation_type, '[0-9]+', 'Unknown', 'g'), '[\t-\r ]', '', 'g')
