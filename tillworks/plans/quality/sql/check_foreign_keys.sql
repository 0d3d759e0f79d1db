-- with: broken_links
SELECT * FROM broken_links
