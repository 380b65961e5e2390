-- Statistics of the 17 regression features over prepared sales.
WITH prepared AS (SELECT DISTINCT id, sale_date, price, bedrooms, bathrooms, sqft_living, sqft_lot, floors, waterfront, view, condition, grade, sqft_above, sqft_basement, yr_built, yr_renovated, zipcode, lat, long, sqft_living15, sqft_lot15, CAST(2020 - yr_built AS INTEGER) AS age FROM house_sales WHERE price > 0)
SELECT 'bedrooms' AS feature, CAST(0 AS INTEGER) AS position,
       CAST(count(bedrooms) AS BIGINT) AS count, avg(CAST(bedrooms AS DOUBLE)) AS mean,
       stddev_samp(CAST(bedrooms AS DOUBLE)) AS stddev,
       CAST(min(bedrooms) AS DOUBLE) AS min, CAST(max(bedrooms) AS DOUBLE) AS max
FROM prepared
UNION ALL
SELECT 'bathrooms' AS feature, CAST(1 AS INTEGER) AS position,
       CAST(count(bathrooms) AS BIGINT) AS count, avg(CAST(bathrooms AS DOUBLE)) AS mean,
       stddev_samp(CAST(bathrooms AS DOUBLE)) AS stddev,
       CAST(min(bathrooms) AS DOUBLE) AS min, CAST(max(bathrooms) AS DOUBLE) AS max
FROM prepared
UNION ALL
SELECT 'sqft_living' AS feature, CAST(2 AS INTEGER) AS position,
       CAST(count(sqft_living) AS BIGINT) AS count, avg(CAST(sqft_living AS DOUBLE)) AS mean,
       stddev_samp(CAST(sqft_living AS DOUBLE)) AS stddev,
       CAST(min(sqft_living) AS DOUBLE) AS min, CAST(max(sqft_living) AS DOUBLE) AS max
FROM prepared
UNION ALL
SELECT 'floors' AS feature, CAST(3 AS INTEGER) AS position,
       CAST(count(floors) AS BIGINT) AS count, avg(CAST(floors AS DOUBLE)) AS mean,
       stddev_samp(CAST(floors AS DOUBLE)) AS stddev,
       CAST(min(floors) AS DOUBLE) AS min, CAST(max(floors) AS DOUBLE) AS max
FROM prepared
UNION ALL
SELECT 'condition' AS feature, CAST(4 AS INTEGER) AS position,
       CAST(count(condition) AS BIGINT) AS count, avg(CAST(condition AS DOUBLE)) AS mean,
       stddev_samp(CAST(condition AS DOUBLE)) AS stddev,
       CAST(min(condition) AS DOUBLE) AS min, CAST(max(condition) AS DOUBLE) AS max
FROM prepared
UNION ALL
SELECT 'sqft_lot' AS feature, CAST(5 AS INTEGER) AS position,
       CAST(count(sqft_lot) AS BIGINT) AS count, avg(CAST(sqft_lot AS DOUBLE)) AS mean,
       stddev_samp(CAST(sqft_lot AS DOUBLE)) AS stddev,
       CAST(min(sqft_lot) AS DOUBLE) AS min, CAST(max(sqft_lot) AS DOUBLE) AS max
FROM prepared
UNION ALL
SELECT 'waterfront' AS feature, CAST(6 AS INTEGER) AS position,
       CAST(count(waterfront) AS BIGINT) AS count, avg(CAST(waterfront AS DOUBLE)) AS mean,
       stddev_samp(CAST(waterfront AS DOUBLE)) AS stddev,
       CAST(min(waterfront) AS DOUBLE) AS min, CAST(max(waterfront) AS DOUBLE) AS max
FROM prepared
UNION ALL
SELECT 'view' AS feature, CAST(7 AS INTEGER) AS position,
       CAST(count(view) AS BIGINT) AS count, avg(CAST(view AS DOUBLE)) AS mean,
       stddev_samp(CAST(view AS DOUBLE)) AS stddev,
       CAST(min(view) AS DOUBLE) AS min, CAST(max(view) AS DOUBLE) AS max
FROM prepared
UNION ALL
SELECT 'grade' AS feature, CAST(8 AS INTEGER) AS position,
       CAST(count(grade) AS BIGINT) AS count, avg(CAST(grade AS DOUBLE)) AS mean,
       stddev_samp(CAST(grade AS DOUBLE)) AS stddev,
       CAST(min(grade) AS DOUBLE) AS min, CAST(max(grade) AS DOUBLE) AS max
FROM prepared
UNION ALL
SELECT 'sqft_above' AS feature, CAST(9 AS INTEGER) AS position,
       CAST(count(sqft_above) AS BIGINT) AS count, avg(CAST(sqft_above AS DOUBLE)) AS mean,
       stddev_samp(CAST(sqft_above AS DOUBLE)) AS stddev,
       CAST(min(sqft_above) AS DOUBLE) AS min, CAST(max(sqft_above) AS DOUBLE) AS max
FROM prepared
UNION ALL
SELECT 'sqft_basement' AS feature, CAST(10 AS INTEGER) AS position,
       CAST(count(sqft_basement) AS BIGINT) AS count, avg(CAST(sqft_basement AS DOUBLE)) AS mean,
       stddev_samp(CAST(sqft_basement AS DOUBLE)) AS stddev,
       CAST(min(sqft_basement) AS DOUBLE) AS min, CAST(max(sqft_basement) AS DOUBLE) AS max
FROM prepared
UNION ALL
SELECT 'age' AS feature, CAST(11 AS INTEGER) AS position,
       CAST(count(age) AS BIGINT) AS count, avg(CAST(age AS DOUBLE)) AS mean,
       stddev_samp(CAST(age AS DOUBLE)) AS stddev,
       CAST(min(age) AS DOUBLE) AS min, CAST(max(age) AS DOUBLE) AS max
FROM prepared
UNION ALL
SELECT 'zipcode' AS feature, CAST(12 AS INTEGER) AS position,
       CAST(count(zipcode) AS BIGINT) AS count, avg(CAST(zipcode AS DOUBLE)) AS mean,
       stddev_samp(CAST(zipcode AS DOUBLE)) AS stddev,
       CAST(min(zipcode) AS DOUBLE) AS min, CAST(max(zipcode) AS DOUBLE) AS max
FROM prepared
UNION ALL
SELECT 'lat' AS feature, CAST(13 AS INTEGER) AS position,
       CAST(count(lat) AS BIGINT) AS count, avg(CAST(lat AS DOUBLE)) AS mean,
       stddev_samp(CAST(lat AS DOUBLE)) AS stddev,
       CAST(min(lat) AS DOUBLE) AS min, CAST(max(lat) AS DOUBLE) AS max
FROM prepared
UNION ALL
SELECT 'long' AS feature, CAST(14 AS INTEGER) AS position,
       CAST(count(long) AS BIGINT) AS count, avg(CAST(long AS DOUBLE)) AS mean,
       stddev_samp(CAST(long AS DOUBLE)) AS stddev,
       CAST(min(long) AS DOUBLE) AS min, CAST(max(long) AS DOUBLE) AS max
FROM prepared
UNION ALL
SELECT 'sqft_living15' AS feature, CAST(15 AS INTEGER) AS position,
       CAST(count(sqft_living15) AS BIGINT) AS count, avg(CAST(sqft_living15 AS DOUBLE)) AS mean,
       stddev_samp(CAST(sqft_living15 AS DOUBLE)) AS stddev,
       CAST(min(sqft_living15) AS DOUBLE) AS min, CAST(max(sqft_living15) AS DOUBLE) AS max
FROM prepared
UNION ALL
SELECT 'sqft_lot15' AS feature, CAST(16 AS INTEGER) AS position,
       CAST(count(sqft_lot15) AS BIGINT) AS count, avg(CAST(sqft_lot15 AS DOUBLE)) AS mean,
       stddev_samp(CAST(sqft_lot15 AS DOUBLE)) AS stddev,
       CAST(min(sqft_lot15) AS DOUBLE) AS min, CAST(max(sqft_lot15) AS DOUBLE) AS max
FROM prepared
