SELECT page_id, crawl_id, url, reason FROM {{judged_pages}} WHERE reason IS NOT NULL
