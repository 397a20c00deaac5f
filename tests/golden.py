"""Two small hand-written delivery batches with known outcomes."""

from __future__ import annotations

import datetime as dt

from tripyard.schema import DELIVERED_SCHEMA

HEADER = (
    "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,pickup_longitude,"
    "pickup_latitude,RatecodeID,store_and_fwd_flag,dropoff_longitude,dropoff_latitude,payment_type,fare_amount,"
    "extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount"
)

# Row 2 repeats row 1; row 4 has zero distance and an unknown rate code;
# row 5 crosses from Sunday to Monday; row 6 falls in a daylight-saving
# gap and has an unknown payment code; row 7 is a refund.
BATCH_1 = """\
1,2016-03-07 08:00:00,2016-03-07 08:10:00,1,1.0,-73.98,40.75,1,N,-73.97,40.76,1,7.0,0.0,0.5,2.0,0.0,0.3,9.8
1,2016-03-07 08:00:00,2016-03-07 08:10:00,1,1.0,-73.98,40.75,1,N,-73.97,40.76,1,7.0,0.0,0.5,2.0,0.0,0.3,9.8
2,2016-03-07 08:30:00,2016-03-07 08:45:00,2,2.0,-73.98,40.75,1,N,-73.95,40.78,2,10.0,0.5,0.5,0.0,0.0,0.3,11.3
1,2016-03-07 09:00:00,2016-03-07 09:05:00,1,0.0,0.0,0.0,99,N,0.0,0.0,3,2.5,0.0,0.5,0.0,0.0,0.3,3.3
2,2016-03-13 23:50:00,2016-03-14 00:20:00,3,17.5,-73.78,40.64,2,Y,-73.97,40.76,1,52.0,0.0,0.5,10.0,5.54,0.3,68.34
1,2016-03-13 02:30:00,2016-03-13 02:40:00,1,1.0,-73.99,40.73,1,N,-73.97,40.76,7,6.5,0.5,0.5,0.0,0.0,0.3,7.8
2,2016-03-07 09:30:00,2016-03-07 09:40:00,1,5.0,-73.99,40.73,5,N,-73.95,40.78,4,-15.0,0.0,-0.5,0.0,0.0,-0.3,-15.8
"""

# Row 1 is batch 1's first row spelled differently; rows 2 and 3 are one
# new trip delivered twice, with the timestamps of batch 1's third row.
BATCH_2 = """\
1,2016-03-07 08:00:00,2016-03-07 08:10:00,1,1.00,-73.98,40.75,1,N,-73.97,40.76,1,7,0,.5,2,0,.3,9.80
1,2016-03-07 08:30:00,2016-03-07 08:45:00,1,6.0,-73.99,40.73,1,N,-73.95,40.78,2,19.0,0.5,0.5,0.0,0.0,0.3,20.3
1,2016-03-07 08:30:00,2016-03-07 08:45:00,1,6.0,-73.99,40.73,1,N,-73.95,40.78,2,19.0,0.5,0.5,0.0,0.0,0.3,20.3
"""


def batch(spark, text: str, source_file: str, landed: dt.datetime):
    rows = [(source_file, landed, *line.split(",")) for line in text.strip().splitlines()]
    return spark.createDataFrame(rows, DELIVERED_SCHEMA)


def batch_1(spark):
    return batch(spark, BATCH_1, "feed/2016-03/b1.csv", dt.datetime(2016, 4, 1, tzinfo=dt.timezone.utc))


def batch_2(spark):
    return batch(spark, BATCH_2, "feed/2016-03/b2.csv", dt.datetime(2016, 4, 2, tzinfo=dt.timezone.utc))
