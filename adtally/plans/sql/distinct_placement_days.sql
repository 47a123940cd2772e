SELECT DISTINCT li_code, vendor, vendor_id, date FROM ${veto_cross_flight}
