SELECT rideid, startpoint, endpoint, starttime, endtime,
       CASE WHEN v.vehicleid IS NOT NULL THEN [{
           vehicleid: v.vehicleid,
           serialnumber: v.serialnumber,
           bike_lot: CASE WHEN l.bikelotid IS NOT NULL THEN [{
               bikelotid: l.bikelotid,
               deliverydate: l.deliverydate,
               bike_type: CASE WHEN t.biketypeid IS NOT NULL THEN [t] END
           }] END
       }] END AS vehicle_info
FROM rides r
LEFT JOIN vehicles v ON v.vehicleid = r.vehicleid
LEFT JOIN bikelots l ON l.bikelotid = v.bikelotid
LEFT JOIN bike_types t ON t.biketypeid = l.biketypeid
