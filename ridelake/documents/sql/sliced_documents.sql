-- uses: ride_documents
SELECT slice, d.*
FROM ride_documents d
JOIN (VALUES (1, DATE '2015-09-22', DATE '2019-09-22'),
             (2, DATE '2019-09-22', DATE '2021-09-22'),
             (3, DATE '2021-09-23', DATE '9999-12-31')) slices(slice, first_day, last_day)
  ON starttime::DATE BETWEEN first_day AND last_day
