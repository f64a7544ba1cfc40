-- Each detail page once, with its markup free of comments.
SELECT *, regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g') AS markup
FROM (SELECT DISTINCT * FROM plaza_pages)
