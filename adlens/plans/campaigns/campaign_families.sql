WITH RECURSIVE bearers AS (
    SELECT DISTINCT platform || '/' || campaign_id AS member,
           trim(regexp_replace(translate(campaign_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                               '[ _]+', ' ', 'g'), ' ') AS plain_name
    FROM (SELECT DISTINCT platform, campaign_id, campaign_name FROM ads)
),
reaches(member, relative) AS (
    SELECT member, member FROM bearers
    UNION
    SELECT reaches.member, other.member
    FROM reaches JOIN bearers own ON own.member = reaches.relative JOIN bearers other USING (plain_name)
    WHERE plain_name <> ''
),
members AS (
    SELECT platform, campaign_id, family_id, sum(micros) AS spent, sum(conversions) AS won
    FROM ads JOIN (SELECT member, min(relative) AS family_id FROM reaches GROUP BY member)
        ON member = platform || '/' || campaign_id
    GROUP BY ALL
)
SELECT platform, campaign_id, family_id, count(*) OVER kin AS family_size,
       count(DISTINCT platform) OVER kin AS family_platforms,
       sum(spent) OVER kin / 1e6 AS family_spend, (sum(won) OVER kin)::BIGINT AS family_conversions
FROM members
WINDOW kin AS (PARTITION BY family_id)
