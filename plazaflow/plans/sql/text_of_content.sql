-- The column "content" of the enclosing query without tags, and with the entities that the site uses decoded.
SELECT regexp_replace(content, '<(/?[A-Za-z]|[!?])[^<>]*>', '', 'g')
    .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', '''')
    .replace('&nbsp;', chr(160)).replace('&amp;', '&')
