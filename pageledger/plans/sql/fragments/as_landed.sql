REPLACE (
    orderitemid::DOUBLE AS orderitemid,
    orderitemunitid::DOUBLE AS orderitemunitid,
    threads_communicationid::DOUBLE AS threads_communicationid
)
