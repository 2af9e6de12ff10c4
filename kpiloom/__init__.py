"""kpiloom: a Spark-native data-quality and KPI engine for security and IT operations exports.

Raw exports of incidents, security findings, phishing-awareness campaigns and patch
scans arrive as text. kpiloom profiles them, cleans and types them, checks them against
declarative business rules, joins a department dimension and builds department-by-quarter
KPIs, risk rankings and management reports, all as lazy DataFrame transformations.
"""

__version__ = "0.1.0"
