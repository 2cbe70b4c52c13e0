-- Cards per exact life stage.
SELECT lifestage, CAST(count(*) AS BIGINT) AS cards FROM loyalty_segments WHERE lifestage IS NOT NULL GROUP BY lifestage
