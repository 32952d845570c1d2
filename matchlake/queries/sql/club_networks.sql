-- uses: delivery_sides, name_fields as names, folded_names
WITH RECURSIVE links AS (
    SELECT DISTINCT c.folded AS club, o.folded AS other
    FROM delivery_sides
    JOIN folded_names c ON c.raw_name = club
    JOIN folded_names o ON o.raw_name = opponent
    WHERE c.folded <> '' AND o.folded <> ''
), reached AS (
    SELECT club, club AS other FROM links
    UNION
    SELECT r.club, l.other FROM reached r JOIN links l ON l.club = r.other
)
SELECT club, min(other) AS network, count(*) AS network_size FROM reached GROUP BY club
