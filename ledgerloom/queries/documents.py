"""Text extraction queries over the directory tree stored in the `share_files` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.operators import archives, extraction, inventory, pdf_layout
from ledgerloom.operators.columns import union_all
from ledgerloom.sources.tables import read_file_bodies


def _read_share_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_bodies(spark, data_dir, "share_files")


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all archive members with their sizes and checksums, plus any unreadable archives."""
    return archives.describe_members(
        _read_share_files(spark, data_dir).filter(archives.is_archive())
    )


def expand_nested_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract text from every archive member, unpacking nested archives recursively."""
    members = archives.unpack_nested(
        _read_share_files(spark, data_dir).filter(archives.is_archive())
    )
    return extraction.extract_texts(members).drop("detail")


def extract_text_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every TXT and CSV file, reporting invalid UTF-8 as an error."""
    return extraction.decode_plain_texts(_read_share_files(spark, data_dir))


def extract_text_docx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the body paragraphs of every DOCX file."""
    texts = extraction.extract_office_texts(_read_share_files(spark, data_dir), "docx")
    return texts.withColumnRenamed("n_parts", "n_paragraphs")


def extract_text_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cell text from all sheets of every XLSX file."""
    texts = extraction.extract_office_texts(_read_share_files(spark, data_dir), "xlsx")
    return texts.withColumnRenamed("n_parts", "n_sheets")


def extract_text_pdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text layer of every PDF file as a single line, in drawing order."""
    texts = extraction.extract_office_texts(_read_share_files(spark, data_dir), "pdf")
    return texts.withColumnRenamed("n_parts", "n_pages")


def extract_text_pdf_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract PDF text in reading order from both file tables, with the table name in `source`."""
    file_tables = (
        read_file_bodies(spark, data_dir, table_name).select(
            lit(table_name).alias("source"), "*"
        )
        for table_name in ("report_files", "share_files")
    )
    return pdf_layout.extract_layout_texts(union_all(file_tables))


def extract_report_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract PDF text in reading order from `report_files`, including columns and tables."""
    return pdf_layout.extract_layout_texts(
        read_file_bodies(spark, data_dir, "report_files")
    )


def extract_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each non-archive file's content by file type, using a placeholder if it has no text."""
    return extraction.extract_texts(
        _read_share_files(spark, data_dir).filter(~archives.is_archive())
    )


def crawl_folder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text extraction coverage and failures per folder."""
    files = extraction.with_members(_read_share_files(spark, data_dir))
    return inventory.folder_report(extraction.extract_chunks(files))
