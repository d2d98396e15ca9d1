"""Synthetic data for a school district, small enough to verify by hand."""

import textwrap

from tests.support import extract
from tests.upload_model import FILE_NAMES

SOURCES = {
    "student_demographic": """
        Student Number,Legal First Name,Grade,School Number,Homeroom,Teacher ID,Teacher Name,Enrolment Status
        1001,Ana,K,10,A1,T1,Lee,Active
        1002,Ben,1,10,A1,T2,Roy,PreReg
        1003,Cam,2,10,,T2,Roy,Withdrawn
        1004,Dee,9,20,,,,Active
        1005,Eli,10,20,,,,active
        1006,Fay,KG,20,,,,
    """,
    "staff_info": """
        Teacher Id,First Name,Last Name,Email Address,Teaching Staff,School Number
        T1,Kim,Lee,t1@example.org,Y,10
        T2,Pat,Roy,t2@example.org, y ,10
        T3,Sam,Singh,t3@example.org,Y,20
        T4,Alex,Wong,,N,20
    """,
    "emergency_contacts": """
        Student Number,First Name,Last Name,Email Address
        1001,Jo,Abel,jo@example.org
        1001,Jo,Abel,jo@example.org
        9999,Max,Moss,
    """,
    "course_info": """
        School Number,Course Code,Title
        20,ART9,Art 9
        20,ART10,Art 10
        20,MA10,Math 10
        20,MA10,Math Ten
    """,
    "student_schedule": """
        School Year,School Number,Student ID,Grade,Master Timetable ID,District Course Code,Teacher ID,Section Letter
        2025/2026,10,1001,K,M0,LIT,T1,A
        2025/2026,20,1004,9,M1,ART9,T3,A
        2025/2026,20,1005,10,M2,ART10,T3,A
        2025/2026,20,1005,10,M3,MA10,T4,B
        2025/2026,20,1004,9,M3,MA10,T4,B
        2025/2026,20,1004,9,M3,MA10,T4,B
        2025/2026,20,1006,KG,M4,ZZ,,
    """,
    "class_info": """
        School Number,Teacher ID,Teacher Name,Master Timetable ID,Course Code,Term,Semester,Day,Period
        20,T3,Singh,M1,ART9,1,1,A,2
        20,T3,Singh,M2,ART10,1,1,A,2
        20,T4,Wong,M2,ART10,1,1,A,2
        20,T4,Wong,M3,MA10,1,1,B,3
    """,
}

OUTPUTS = {
    "Students": """
        1001,1001,Ana,,,KG,Active,10,A1,,,,,,
        1002,1002,Ben,,,01,PreReg,10,A1,,,,,,
        1003,1003,Cam,,,02,Inactive,10,,,,,,,
        1004,1004,Dee,,,09,Active,20,,,,,,,
        1005,1005,Eli,,,10,Inactive,20,,,,,,,
        1006,1006,Fay,,,UG,Inactive,20,,,,,,,
    """,
    "Staff": """
        T1,Kim,Lee,t1@example.org,teacher,10
        T2,Pat,Roy,t2@example.org,teacher,10
        T3,Sam,Singh,t3@example.org,teacher,20
        T4,Alex,Wong,,administrator,20
    """,
    "Family": """
        Jo,Abel,jo@example.org,1001
        Jo,Abel,jo@example.org,1001
        Max,Moss,,9999
    """,
    "Classes": """
        10_A1_2025,A1 - Lee (2025),KG,10,2025-08-25,2026-07-25
        10_UnassignedHomeroom_2025,Unassigned Homeroom - Roy (2025),02,10,2025-08-25,2026-07-25
        BLENDED_20_T3_1_1_A_2_2025,Singh Art 10 / Art 9 (09/10) 2025,,20,2025-08-25,2026-07-25
        M3_2025,Wong Math 10 (B) 2025,10,20,2025-08-25,2026-07-25
        M4_2025,Unknown Course 2025,UG,20,2025-08-25,2026-07-25
    """,
    "Enrollments": """
        10_A1_2025,1001,student,10
        10_A1_2025,1002,student,10
        10_UnassignedHomeroom_2025,1003,student,10
        10_A1_2025,T1,teacher,10
        10_UnassignedHomeroom_2025,T2,teacher,10
        BLENDED_20_T3_1_1_A_2_2025,1004,student,20
        BLENDED_20_T3_1_1_A_2_2025,1005,student,20
        M3_2025,1005,student,20
        M3_2025,1004,student,20
        M4_2025,1006,student,20
        BLENDED_20_T3_1_1_A_2_2025,T3,teacher,20
        BLENDED_20_T3_1_1_A_2_2025,T4,teacher,20
        M3_2025,T4,teacher,20
    """,
}


def records(*entities):
    """Return the ``(entity, record)`` pairs that the standard profile is expected to export."""
    return [
        (entity, line.strip())
        for entity in entities or OUTPUTS
        for line in OUTPUTS[entity].strip().splitlines()
    ]


def tables(spark, **overrides):
    """Return source DataFrames keyed by role. ``overrides`` maps a role to replacement text, or None to omit it."""
    return {
        role: extract(spark, text)
        for role, text in (SOURCES | overrides).items()
        if text is not None
    }


def write_files(folder):
    """Write the sources under the standard profile's file names and return the folder path."""
    folder.mkdir()
    for role, text in SOURCES.items():
        (folder / FILE_NAMES["standard"][role]).write_text(textwrap.dedent(text))
    return str(folder)
