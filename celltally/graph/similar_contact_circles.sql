WITH circles AS (
    SELECT src, dst, count(*) OVER (PARTITION BY src) AS size FROM contact_links QUALIFY size >= 5
)
SELECT a.src AS number_a, b.src AS number_b, count(*) AS shared_contacts,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM circles a
JOIN circles b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.size, b.size
HAVING similarity >= 0.5
