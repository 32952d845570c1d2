-- uses: delivery_sides
SELECT DISTINCT md5(upper(trim(club, ' '))) AS club_id, club FROM delivery_sides
