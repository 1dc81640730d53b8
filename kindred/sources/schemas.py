"""Declared schemas of the prospecting inputs.

Every input is read with a declared schema: identifiers and industry codes are
text from the scan onwards, so leading zeros survive and nothing is inferred
from a sample of the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Firmographic attributes in table order (after the enterprise key).
FIRMOGRAPHIC_FIELDS: list[tuple[str, T.DataType]] = [
    ("BE_Company_Name", S),
    ("BE_ABI_Number", S),
    ("BE_Web_Address_URL", S),
    ("BE_Metro_Micro_Indicator", S),
    ("BE_Primary_SIC_Code", S),
    ("BE_NAICS_Code8", S),
    ("BE_Location_Employment_Size_Code", S),
    ("BE_Location_Sales_Volume_Description", S),
    ("BE_Business_Status_Code", S),
    ("BE_Public_Private_Code", S),
    ("BE_Asset_Size_Indicator", S),
    ("BE_Public_Filing_Indicator", S),
    ("BE_Yellow_Page_Code", S),
    ("BE_Affluent_Neighborhood_Location_Indicator", S),
    ("BE_Big_Business_Indicator", S),
    ("BE_High_Income_Executive_Indicator", S),
    ("BE_High_Tech_Business_Indicator", S),
    ("BE_Medium_Business_Entrepreneur_Indicator", S),
    ("BE_Small_Business_Entrepreneur_Indicator", S),
    ("BE_Growing_Shrinking_Indicator", S),
    ("BE_Year_First_Appeared_in_Yellow_Pages", I),
    ("BE_Contact_First_Name", S),
    ("BE_Contact_Last_Name", S),
    ("BE_Contact_Title", S),
    ("BE_Primary_City_Name", S),
    ("BE_Primary_State_Abbreviation", S),
    ("BE_Primary_ZIP_Code", S),
    ("BE_Census_Tract", S),
    ("BE_Location_Employee_Count", D),
    ("BE_Location_Sales_Volume_Actual", D),
    ("BE_Square_Footage", D),
]
FIRMOGRAPHIC_COLUMNS = [n for n, _ in FIRMOGRAPHIC_FIELDS]
FIRMOGRAPHIC_DOUBLES = [n for n, t in FIRMOGRAPHIC_FIELDS if t == D]
FIRMOGRAPHIC_STRINGS = [n for n, t in FIRMOGRAPHIC_FIELDS if t == S]

# Revenue columns carried by the candidate list.
REVENUE_COLUMNS = [
    "Lubes_Combined",
    "AF_Yr16", "Gain_Yr16", "Oil_Yr16", "PE_Yr16",
    "AF_Yr17", "Gain_Yr17", "Oil_Yr17", "PE_Yr17",
    "AF_Yr18", "Gain_Yr18", "Oil_Yr18", "PE_Yr18",
    "Total_Rev",
]

SEED_CUSTOMERS = _struct([("source", S), ("sourcesystemid", S)])

DIM_CUSTOMERS = _struct([
    ("CustomerKey", L),
    ("Source", S),
    ("SourceSystemID", S),
    ("CustomerName", S),
    ("CustomerPhone", S),
    ("MailingAddress", S),
    ("MailingAddress2", S),
    ("MailingCity", S),
    ("MailingState", S),
    ("MailingPostalCode", S),
    ("MailingCountry", S),
    ("CreditLimit", D),
    ("CustomerType", S),
])

ENTERPRISE_LINKS = _struct([("CustomerKey_DimCustomer", L), ("CustomerEnterpriseKey", L)])

FIRMOGRAPHICS = _struct([("CustomerEnterpriseKey", S)] + FIRMOGRAPHIC_FIELDS)

PROSPECTS = _struct(
    [("CustomerEnterpriseKey", S), ("CustomerKey_y", L), ("CustomerGroup", S)]
    + FIRMOGRAPHIC_FIELDS
    + [(c, D) for c in REVENUE_COLUMNS]
)

INVOICE_LINES = _struct([
    ("SalesLineKey", L),
    ("CustomerID", L),
    ("CustomerAddressKey", L),
    ("CustomerKey", L),
    ("WarehouseKey", L),
    ("CustomerAddrName", S),
    ("CustomerAddrAddress", S),
    ("CustomerAddrCity", S),
    ("CustomerAddrState", S),
    ("CustomerAddrPostalCode", S),
    ("ProductDesc", S),
    ("ProductCategory", S),
    ("ProductSubCategory", S),
    ("ProductType", S),
    ("ProductGroup", S),
    ("ProductSegmentation", S),
    ("IsClosed", I),
    ("IsNationalAccount", S),
    ("ModeOfTransportCode", S),
    ("WarehouseType", S),
    ("InvoiceDateKey", I),
    ("Quantity", D),
    ("InvoiceAmount", D),
    ("LoadedAt", T.TimestampType()),
])

WAREHOUSES = _struct([
    ("WarehouseKey", L),
    ("WarehouseName", S),
    ("WarehouseType", S),
    ("WarehouseState", S),
])

SCHEMAS: dict[str, T.StructType] = {
    "seed_customers": SEED_CUSTOMERS,
    "dim_customers": DIM_CUSTOMERS,
    "enterprise_links": ENTERPRISE_LINKS,
    "firmographics": FIRMOGRAPHICS,
    "prospects": PROSPECTS,
    "invoice_lines": INVOICE_LINES,
    "warehouses": WAREHOUSES,
}
