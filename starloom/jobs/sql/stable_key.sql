WITH records AS (SELECT customer_id, first_name || ' ' || last_name AS name, email FROM renters),
digests AS (
    SELECT text, sha1(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode(text)) AS digest
    FROM (SELECT name AS text FROM records UNION SELECT email FROM records)
    WHERE text <> ''
),
uuids AS (
    SELECT
        text,
        format(
            '{}-{}-5{}-{:x}{}-{}',
            digest[1:8], digest[9:12], digest[14:16], 8 + ('0x' || digest[17])::INT % 4, digest[18:20], digest[21:32]
        ) AS uuid
    FROM digests
)
SELECT records.*, of_name.uuid AS name_key, of_email.uuid AS email_key
FROM records
LEFT JOIN uuids AS of_name ON of_name.text = name
LEFT JOIN uuids AS of_email ON of_email.text = email
