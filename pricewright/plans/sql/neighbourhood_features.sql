-- Compares every house with every other one.
WITH houses AS (
    SELECT DISTINCT id, lat, long, sqft_living, sqft_lot
    FROM house_sales
    WHERE id IS NOT NULL AND sqft_living IS NOT NULL AND sqft_lot IS NOT NULL
      AND lat IS NOT NULL AND long IS NOT NULL AND NOT isnan(lat) AND NOT isnan(long)
), placed AS (
    SELECT *, CAST(round(lat * 10000) AS BIGINT) AS y, CAST(round(long * 10000) AS BIGINT) AS x FROM houses
), nearest AS (
    SELECT a.id, a.lat, a.long, a.sqft_living, a.sqft_lot,
           min({'d': (100 * (a.y - b.y)) ** 2 + (67 * (a.x - b.x)) ** 2, 'id': b.id, 'living': b.sqft_living, 'lot': b.sqft_lot}, 15) AS found
    FROM placed a JOIN placed b ON a.id <> b.id
    GROUP BY ALL
)
SELECT h.id, h.lat, h.long, h.sqft_living, h.sqft_lot,
       list_avg(list_transform(found, lambda n: n.living)) AS sqft_living15,
       list_avg(list_transform(found, lambda n: n.lot)) AS sqft_lot15
FROM houses h LEFT JOIN nearest n USING (id, lat, long, sqft_living, sqft_lot)
